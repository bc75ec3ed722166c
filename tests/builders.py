"""Test data builders. All rows, including the corrupt ones, are synthetic."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidlens.functions.times import DAY_MS, EARLIEST_MS, HOUR_MS, LATEST_MS
from bidlens.models.inputs import FeatureSet, ModelInputs
from bidlens.models.network import Architecture, Network
from bidlens.models.scoring import Model
from bidlens.schema import BOOLEAN, DOUBLE, INT, LONG, NETWORK, TEXT, struct_of
from bidlens.sources.files import small_table

DAY = date(2024, 3, 11)
NOON_MS = int(datetime(2024, 3, 11, 12, tzinfo=UTC).timestamp() * 1000)

EDGE_CASE_TEXTS = (
    *("", " ", " padded ", "None", "null", "NA", "NaN", "\\N", "007", "1e5", "#note"),
    *(
        '"',
        '""',
        'a "b", c',
        "'",
        "\\",
        'end\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\t",
        "a\0b",
    ),
    *("﻿mark", "café", "café", "￮", "\U0001f600", "long " * 3000),
)


def bid(
    network_id: int | None, price: float | None, status: str | None, **fields: object
) -> dict:
    """Build a bid response for an event's ``bids`` array."""
    ids = {"campaignID": "campaign", "creativeID": "creative", "seatId": "seat"}
    return {
        "networkId": network_id,
        "price": price,
        "responseStatus": status,
        **ids,
        **fields,
    }


def event(**fields: object) -> dict:
    """Build an event, by default a noon ad request won by network 1. Unset fields are null."""
    return {
        "sessionId": 1,
        "eventType": "AD_REQUEST",
        "sdkEvent": False,
        "eventTimestamp": NOON_MS,
        "adFormat": 1,
        "GDPRConsent": True,
        "dnt": False,
        "publisherId": 5,
        "networkInstancePlacementId": 50,
        "floorPrice": 0.5,
        "clearPrice": 1.0,
        "winnerBidderGroup": "RTB",
        "adNetworkId": 1,
        "winBid": 2.0,
        "extractedCampaignId": "campaign",
        "creativeId": "creative",
        "seatId": "seat",
        "day": DAY,
        "hour": 12,
        **fields,
    }


def impression(
    session_id: int | None, timestamp_ms: int | None, **fields: object
) -> dict:
    """Build an impression event for an auction."""
    return event(
        eventType="IMPRESSION",
        sessionId=session_id,
        eventTimestamp=timestamp_ms,
        **fields,
    )


def message(offset: int, payload: Mapping | str | None, partition: int = 0) -> dict:
    """Build a topic message whose payload is a JSON-serialized event or a raw string."""
    if isinstance(payload, Mapping):
        payload = json.dumps(
            {k: v for k, v in payload.items() if k not in ("day", "hour")}
        )
    return {
        "messageOffset": offset,
        "topicPartition": partition,
        "appendedAt": datetime(2024, 3, 12, tzinfo=UTC),
        "payload": payload,
    }


def edge_case_events() -> list[dict]:
    """Build edge-case events covering timestamps, prices, ages, strings, arrays and duplicates."""
    losing_bids = [bid(2, 1.5, "LostOnPrice"), bid(3, None, "NoBid")]
    timestamps = (
        None,
        0,
        -1,
        EARLIEST_MS,
        EARLIEST_MS - 1,
        LATEST_MS,
        LATEST_MS + 1,
        2**63 - 1,
    )
    prices = (None, math.nan, math.inf, -math.inf, 0.0, -1.0, 1e6)
    ages = (
        " 40 ",
        "\t40",
        "40\n",
        "+7",
        "-0.5",
        "29.",
        ".5",
        "1e2",
        "٤",
        "2147483648",
        "007",
    )
    before_midnight = NOON_MS + 12 * HOUR_MS - 1
    return [
        {"day": date(2023, 12, 31), "hour": 0},
        *(event(sessionId=2, eventTimestamp=ts, bids=losing_bids) for ts in timestamps),
        *(impression(2, ts, billable=True, iaGross=0.002) for ts in timestamps),
        *(
            event(sessionId=3, winBid=p, bids=[bid(2, p, "LostOnPrice")])
            for p in prices
        ),
        *(event(sessionId=4, floorPrice=p) for p in prices[:-1]),
        *(event(sessionId=5, clearPrice=p) for p in prices[:-1]),
        *(
            impression(None, NOON_MS, billable=True, iaGross=p, publisherId=None)
            for p in prices
        ),
        *(event(sessionId=6, age=age) for age in ages),
        *(
            event(sessionId=7, city=text, dealId=text, size=text)
            for text in EDGE_CASE_TEXTS
        ),
        *(
            event(sessionId=8, storeCategories=c)
            for c in ([], [None, "a"], [""], ["b", "a"])
        ),
        event(
            sessionId=9,
            adNetworkId=None,
            bids=[None, bid(None, 1.0, "Won"), bid(2, 1.0, None)],
        ),
        event(
            sessionId=None,
            bids=[bid(4, 3.0, "lostonprice"), bid(629, 9.0, "LostOnPrice")],
        ),
        event(
            sessionId=10,
            auctionType="Second place price",
            bids=[bid(2, 2.0, "LostOnPrice")],
        ),
        event(sessionId=11, eventTimestamp=before_midnight),
        event(sessionId=11, eventTimestamp=before_midnight, floorPrice=0.25),
        *(
            impression(11, before_midnight + ms)
            for ms in (-1, 0, 1, 1, HOUR_MS, HOUR_MS + 1)
        ),
        *[
            event(
                sessionId=12, eventTimestamp=NOON_MS - 20 * DAY_MS, bids=losing_bids * 2
            )
        ]
        * 400,
    ]


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from mappings. Missing fields are null; unknown fields are dropped."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame from mappings."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    return small_table(spark, rows, StructType.fromDDL(schema))


def append_parquet_file(
    directory: Path, rows: Iterable[Mapping], schema: StructType
) -> None:
    """Add a Parquet file to ``directory`` to simulate newly arrived data."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


TOY_FEATURES = FeatureSet(
    ("actualNetworkId", "hour", "device", "consent"), ("floorPrice",)
)
TOY_SCHEMA = struct_of(
    sessionId=LONG,
    actualNetworkId=LONG,
    hour=INT,
    device=TEXT,
    consent=BOOLEAN,
    floorPrice=DOUBLE,
    actualBidPrice=DOUBLE,
    actualResponseStatus=INT,
    split=TEXT,
)


def toy_bids(num_rows: int = 1500) -> list[dict]:
    """Generate bids where price depends on network, hour and floor, and status on network.

    Device and consent are noise features. Device is skewed: one value covers a third of the rows.
    """
    rng = np.random.default_rng(7)

    def make_row(index: int) -> dict:
        network_id = int(rng.integers(4))
        hour = int(rng.integers(6))
        floor_price = rng.random()
        return {
            "sessionId": index,
            "actualNetworkId": network_id or None,
            "hour": hour,
            "device": "zero" if index % 3 == 0 else f"device {rng.integers(400)}",
            "consent": (True, False, None)[rng.integers(3)],
            "floorPrice": None if index % 97 == 0 else floor_price,
            "actualBidPrice": 0.5 * network_id
            + 0.3 * hour
            + floor_price
            + 0.05 * rng.normal(),
            "actualResponseStatus": (0, 2, 8, 9)[network_id],
            "split": ("train", "train", "train", "validation", "test")[index % 5],
        }

    return [make_row(index) for index in range(num_rows)]


def lookup_model(target: str, outputs_by_network: Mapping[int, list[float]]) -> Model:
    """Build a model with no hidden layers that returns fixed outputs for each ad network id."""
    labels = {NETWORK: pa.array(map(str, outputs_by_network), pa.string())}
    weights = np.array(list(outputs_by_network.values()), float)
    architecture = Architecture(len(weights) + 1, 0, (weights.shape[1],))
    network = Network(architecture, np.zeros(architecture.size))
    network.slot_weights[:-1] = weights
    return Model(target, ModelInputs(labels, {}), network)
