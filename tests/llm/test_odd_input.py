"""Edge cases for operators and stages: nulls, blank and very long texts, duplicate rows, column conflicts, empty input."""

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from curbcast.llm.mixing import mix_sources, tempered_weights
from curbcast.llm.simhash import find_near_duplicate_groups
from curbcast.llm.tables import SCHEMAS
from curbcast.llm.toxicity import ToxicityTagger
from curbcast.llm.weak_labels import derive_spans_from_labels
from curbcast.session import create_small_df
from tests.llm.corpus import prose

ROWS = [
    (1, None, None, None, None),
    (2, "", "north", "a", 0),
    (3, " \n\t", "north", "a", 3),
    (None, prose(1), "north", None, None),
    *[(4, prose(2), "north", "b", 9)] * 2,
    (5, prose(3, 40_000), "south", "b", 9),
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "Score kept leaks shard copy row key host count identity fingerprint secrets n_lines spans toxic".split()


def tag_toxicity(docs):
    labels_df = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    return ToxicityTagger.fit(derive_spans_from_labels(docs, labels_df)).tag(docs)


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def docs(spark, request):
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS} | {
        "a.b": create_map(lit(1), lit(2))
    }
    return (
        create_small_df(spark, request.param, SCHEMAS["documents"])
        .withColumns(extra_columns)
        .coalesce(2)
    )


def find_overwritten_columns(rows):
    return {
        name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if row.asDict().get(name) != "mine"
    }


def test_near_duplicate_grouping_handles_edge_cases(docs):
    groups = (
        find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .orderBy("doc_id")
        .collect()
    )
    assert (
        groups
        == [(None, None), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 5)][
            : docs.count()
        ]
    )


def test_mixing_handles_edge_cases(docs):
    rows = mix_sources(docs, tempered_weights(1), epochs=12).drop("text").collect()
    assert {row.doc_id for row in rows} == {row.doc_id for row in docs.collect()}
    assert find_overwritten_columns(rows) <= {"copy"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_schema_and_return_only_input_rows(
    spark, docs, tiny_data_dir, name, stage
):
    result_df = stage(spark, docs, tiny_data_dir)
    if name == "sharding":
        result_df = result_df.drop("shard", "virtual_slot")
        docs = docs.drop("shard")
    input_rows = docs.collect()
    output_rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert all(row in input_rows for row in output_rows)
    expected_counts = {
        "quality": 4,
        "near_dedup": 4,
        "decontamination": 7,
        "mixing": len(output_rows),
        "sharding": 7,
    }
    assert len(output_rows) == (expected_counts[name] if input_rows else 0)
