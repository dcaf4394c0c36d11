"""A small synthetic town dataset with known patterns and edge cases, for jobs that have no SQL reference query.

Snow requests correlate with snowfall and low temperatures, some services close slowly, and the communities form
three clusters. The data is skewed: one community has a third of the requests, and one request has hundreds of
duplicates.
"""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from curbcast.session import to_struct_type
from curbcast.sources.tables import (
    CONTINUOUS_MEASURE_COLUMNS,
    REQUEST_STRING_COLUMNS,
    SCHEMAS,
)
from tests.support import write_table

SNOW_SERVICES = ["Ploughing", "Icy path"]
OTHER_SERVICES = [
    "",
    " Ploughing",
    'Bins, "bulky"\nand large',
    "Café",
    "\U0001f6b2",
    *(f"S{n}" for n in range(13)),
]
COMMUNITIES = [f"{i:02d}" for i in range(18)]
BASE_REQUEST_COUNT = 26_000


def build_town_dataset(data_dir: Path) -> str:
    rng = np.random.default_rng(11)
    weather = _generate_weather(rng)
    requests = _requests(rng, weather)
    tables = {
        "weather_daily": weather,
        "weather_responses": make_weather_responses(weather),
        "snow_services": pd.DataFrame({"service_name": SNOW_SERVICES}),
        "service_requests": pd.concat([requests, requests.iloc[[7] * 300]]),
        "request_updates": requests.tail(4000)
        .assign(update_id=range(4000))
        .iloc[[*range(4000), 5, 5]],
        "communities": _generate_communities(),
        "risk_scores": _generate_scores(rng),
    }
    for table_name, pdf in tables.items():
        write_table(
            data_dir,
            table_name,
            pa.Table.from_pandas(
                pdf, to_arrow_schema(to_struct_type(SCHEMAS[table_name]))
            ),
        )
    return str(data_dir)


def _generate_weather(rng: np.random.Generator) -> pd.DataFrame:
    """Generate eight years of daily weather with a few null measures and a few missing days."""
    days = pd.date_range("2018-01-01", "2025-12-31")
    weather = pd.DataFrame(
        rng.gamma(2, 3, (len(days), len(CONTINUOUS_MEASURE_COLUMNS))),
        columns=CONTINUOUS_MEASURE_COLUMNS,
    )
    mean_temp = 4 - 12 * np.cos(days.dayofyear / 58) + rng.normal(0, 5, len(days))
    weather = weather.assign(
        temperature_2m_mean=mean_temp,
        temperature_2m_max=mean_temp + weather.temperature_2m_max,
        temperature_2m_min=mean_temp - weather.temperature_2m_min,
        snowfall_sum=weather.snowfall_sum
        * (mean_temp < 0)
        * (rng.random(len(days)) < 0.25),
    ).round(1)
    weather = weather.mask(rng.random(weather.shape) < 0.001).assign(
        time=days.date, weather_code=3
    )
    return weather.drop([400, 401, 2600])


def make_weather_responses(weather: pd.DataFrame) -> pd.DataFrame:
    """Build API responses for two sites with identical weather. The later response for site 1 is truncated."""
    daily = weather.astype({"time": str}).astype(object).where(weather.notna(), None)
    body = json.dumps({"daily": daily.to_dict("list")})
    responses = {
        "response_id": [1, 2, 3],
        "site_id": [1, 2, 1],
        "body": [body, body, body[:500]],
    }
    return pd.DataFrame(
        {**responses, "fetched_at": pd.date_range("2026-01-01", periods=3)}
    )


def _requests(rng: np.random.Generator, weather: pd.DataFrame) -> pd.DataFrame:
    snow_demand = np.exp(
        0.6 * np.log1p(weather.snowfall_sum) - 0.05 * weather.temperature_2m_mean
    ).fillna(1)
    snow_request_times = pd.to_datetime(
        weather.time.repeat(rng.poisson(snow_demand))
    ).to_numpy()
    other_request_times = np.datetime64("2021-01-01") + rng.integers(
        0, 1830 * 24, BASE_REQUEST_COUNT
    ).astype("m8[h]")
    requested_at = np.hstack([snow_request_times, other_request_times])
    row_count = len(requested_at)

    community_idx = rng.integers(0, len(COMMUNITIES), row_count) * (
        rng.random(row_count) > 0.3
    )
    service_idx = (
        3 * rng.integers(0, 6, row_count)
        + (community_idx + (rng.random(row_count) < 0.3)) % 3
    )
    service_names = np.array(OTHER_SERVICES, object)[service_idx]
    service_names[: len(snow_request_times)] = rng.choice(
        SNOW_SERVICES, len(snow_request_times)
    )
    days_to_close = (
        np.where(
            rng.random(row_count) < np.where(service_idx % 4 == 0, 0.4, 0.03), 8, -1
        )
        + service_idx % 9
    )
    closed_at = pd.Series(requested_at + days_to_close.astype("m8[D]")).mask(
        rng.random(row_count) < 0.03
    )
    statuses = ["Closed", "closed", "Duplicate (Open)", "TO BE DELETED"]
    requests = pd.DataFrame(
        {
            "request_id": rng.choice(2**62, row_count, replace=False),
            "requested_date": requested_at,
            "updated_date": closed_at.fillna(pd.Series(requested_at)),
            "closed_date": closed_at,
            "status_description": rng.choice(
                statuses, row_count, p=[0.96, 0.01, 0.02, 0.01]
            ),
            "source": rng.choice(["Phone", "App"], row_count),
            "service_name": service_names,
            "agency_responsible": [f"A{i // 2}" for i in service_idx],
            "location_type": "Parcel",
            "comm_code": np.array(COMMUNITIES)[community_idx],
            "comm_name": [f"WARD {i // 2}" for i in community_idx],
        }
    )
    string_columns = list(REQUEST_STRING_COLUMNS)
    requests[string_columns] = requests[string_columns].mask(
        rng.random((row_count, len(string_columns))) < 0.005
    )
    return requests.sample(frac=1, random_state=0, ignore_index=True)


def _generate_communities() -> pd.DataFrame:
    """Generate all communities but the last. One has a null site and segment, and one forms a singleton segment."""
    community_idx = pd.Series(range(len(COMMUNITIES) - 1))
    segments = (community_idx % 3).mask(community_idx == 4).mask(community_idx == 5, 9)
    site_ids = (1 + community_idx % 2).mask(community_idx == 4)
    return pd.DataFrame(
        {
            "comm_code": COMMUNITIES[:-1],
            "site_id": site_ids,
            "label_a": segments,
            "label_b": community_idx % 2,
        }
    )


def _generate_scores(rng: np.random.Generator) -> pd.DataFrame:
    row_count = 3000
    risk = rng.random(row_count)
    model_idx = rng.integers(0, 3, row_count)
    scored_at = pd.to_datetime(
        rng.choice(
            ["2024-11-30T23:00", "2024-12-01T00:00", "2025-01-15T08:00"], row_count
        )
    )
    return pd.DataFrame(
        {
            "score_id": range(row_count),
            "question": "slow_closure",
            "model_name": np.array(["smooth", "crowded", "constant"])[model_idx],
            "split_name": np.where(scored_at.year == 2024, "validation", "test"),
            "scored_at": scored_at,
            "y": (rng.random(row_count) < risk)
            - (rng.random(row_count) < 0.01).astype(int),
            "score": np.choose(model_idx, [1.01 * risk, 0.4 + risk * 1e-9, 0.2]),
            "weight": rng.choice(
                [np.nan, 0, -1, 2, 1e6], row_count, p=[0.5, 0.01, 0.01, 0.47, 0.01]
            ),
        }
    )
