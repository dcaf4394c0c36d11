"""Integration tests for the jobs and the pipeline on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from urllib.parse import urlsplit

import pandas as pd
import pytest

import corpus_pipeline
from curbcast.llm import queries
from curbcast.llm.__main__ import main
from curbcast.llm.sharding import SlotMap
from curbcast.llm.tables import read_table
from tests.llm.test_simhash import find_component_roots, plain_fingerprint
from tests.support import to_pandas


@pytest.fixture(scope="module")
def given(sample_dir):
    documents, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return documents.merge(labels, how="left").set_index("doc_id").sort_index()


def run(job, spark, data_dir, key="doc_id"):
    return (
        to_pandas(job(spark, data_dir))
        .set_index(key, verify_integrity=True)
        .sort_index()
    )


def flag_contaminated_texts(texts, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(map(normalize, pd.read_parquet(f"{data_dir}/benchmark.parquet").text))
    return [any(item in text for item in items) for text in map(normalize, texts)]


def test_predicts_toxicity_of_held_out_documents(spark, sample_dir, given):
    scores = run(queries.toxicity_scores, spark, sample_dir)
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in given.index
    ]
    positive_rate_by_label = (
        scores[scores.held_out].join(given.toxic).groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[0] < 0.05
    assert positive_rate_by_label[1] > 0.7


def test_identifies_languages_of_held_out_documents(spark, sample_dir, given):
    predictions = run(queries.language_id, spark, sample_dir)
    assert (predictions.lang_pred == given.lang)[predictions.held_out].mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_quality_verdicts_match_labels(spark, sample_dir, given):
    verdicts = run(queries.quality_verdicts, spark, sample_dir).join(given.quality)
    assert verdicts[~verdicts.base_failed].groupby("quality").kept.mean().tolist() == [
        0,
        1,
    ]


def test_flags_documents_containing_benchmark_items(spark, sample_dir, given):
    contaminated = run(queries.benchmark_leaks, spark, sample_dir).contaminated
    assert contaminated.tolist() == flag_contaminated_texts(given.text, sample_dir)
    assert contaminated.any()


def test_simhash_groups_match_brute_force(spark, tiny_data_dir):
    texts = (
        pd.read_parquet(f"{tiny_data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
        .text
    )
    fingerprints = list(map(plain_fingerprint, texts))
    groups = run(queries.simhash_groups, spark, tiny_data_dir)
    assert groups.fingerprint.tolist() == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert (
        groups.component_id.tolist()
        == texts.index[find_component_roots(fingerprints, 4)].tolist()
    )


def test_shards_are_balanced_with_contiguous_slots(spark, sample_dir, given):
    assignments = run(queries.shard_assignment, spark, sample_dir)
    assert assignments["size"].tolist() == [
        len(text.encode()) + 8 for text in given.text
    ]
    assert assignments.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in given.text
    ]
    shards = assignments.groupby("shard")
    assert shards["size"].sum().tolist() == pytest.approx(
        [assignments["size"].sum() / 24] * 24, rel=0.01
    )
    assert all(sorted(rows.slot) == list(range(len(rows))) for _, rows in shards)


def test_html_extraction_returns_blocks_of_article_element(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").sort_values("page_id")
    assert run(
        queries.html_extraction, spark, sample_dir, "page_id"
    ).text.tolist() == list(map(extract_article, pages.html))


def test_line_dedup_removes_only_per_host_boilerplate(spark, sample_dir):
    def extract_lines(page):
        parts = re.split(
            r"</?(?:li|div|h1|p|br|footer)\b[^>]*>|\n", page.partition("<body>")[2]
        )
        return list(
            filter(
                None,
                (
                    html.unescape(re.sub("<[^>]*>", "", part)).strip(" ")
                    for part in parts
                ),
            )
        )

    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").sort_values("page_id")
    parsed_pages = [
        (urlsplit(page.url).hostname.removeprefix("www."), extract_lines(page.html))
        for page in pages.itertuples()
    ]
    page_counts = Counter(host for host, _ in parsed_pages)
    line_counts = Counter(
        (host, line) for host, lines in parsed_pages for line in set(lines)
    )
    boilerplate = {
        (host, line)
        for (host, line), count in line_counts.items()
        if count >= 3 and 10 * count > page_counts[host]
    }
    expected = [
        "\n".join(line for line in lines if (host, line) not in boilerplate)
        for host, lines in parsed_pages
    ]
    assert (
        run(queries.line_dedup, spark, sample_dir, "page_id").text.tolist() == expected
    )


@pytest.mark.parametrize("job", [queries.source_mixing, queries.line_dedup])
def test_mixing_and_line_dedup_use_no_python_udfs(spark, sample_dir, capsys, job):
    result_df = job(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert not result_df.where(
        f"{'copy' if 'copy' in result_df.columns else 'n_dropped_lines'} > 0"
    ).isEmpty()


def test_only_small_text_tables_are_repartitioned(
    spark, tiny_data_dir, capsys, monkeypatch
):
    def is_shuffled(table_name):
        read_table(spark, tiny_data_dir, table_name).explain()
        return "Exchange" in capsys.readouterr().out

    assert is_shuffled("documents") == (spark.sparkContext.defaultParallelism > 1)
    assert not is_shuffled("labels")
    monkeypatch.setattr("curbcast.llm.tables.MIN_SPLIT_BYTES", 1)
    assert not is_shuffled("documents")


def test_cli_runs_job_by_name(tiny_data_dir, tmp_path):
    main(["html_extraction", tiny_data_dir, str(tmp_path)])
    assert len(pd.read_parquet(tmp_path)) == len(
        pd.read_parquet(f"{tiny_data_dir}/pages.parquet")
    )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_dir, given, tmp_path
):
    shards = to_pandas(corpus_pipeline.run(spark, sample_dir, str(tmp_path)))
    filtered, deduplicated, decontaminated, mixed = (
        pd.read_parquet(tmp_path / name).sort_values("doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(given.quality[filtered.doc_id].dropna()) == {1}
    root_indices = sorted(
        set(find_component_roots(list(map(plain_fingerprint, filtered.text)), 4))
    )
    assert deduplicated.doc_id.tolist() == filtered.doc_id.iloc[root_indices].tolist()
    assert (
        decontaminated.doc_id.tolist()
        == deduplicated.doc_id.mask(
            flag_contaminated_texts(deduplicated.text, sample_dir)
        )
        .dropna()
        .tolist()
    )
    assert set(mixed.doc_id) < set(decontaminated.doc_id)
    assert Counter(shards.doc_id) == Counter(mixed.doc_id)
    slot_map = SlotMap.load(spark, str(tmp_path / "slot_map"))
    assert shards.shard.tolist() == [
        slot_map.shard_of_slot[slot] for slot in shards.virtual_slot
    ]
    assert len(list((tmp_path / "sharding").glob("shard=*"))) == 24
