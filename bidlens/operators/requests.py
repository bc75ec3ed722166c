"""Ad requests and their derived context features, for both logged and live traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens import codes
from bidlens.functions.columns import built_once
from bidlens.functions.times import calendar_features, event_day, event_time
from bidlens.functions.values import (
    binary_flag,
    enum_code,
    fill_blank,
    first_element,
    lenient_int,
)
from bidlens.schema import CONTEXT_COLUMNS

# Maps each string feature to its source event field.
_TEXT_FEATURES = {
    "actualCity": "city",
    "actualCountryCode": "countryCode",
    "actualBundleId": "bundleId",
    "actualDeviceIDType": "deviceIDType",
    "actualDeviceId": "deviceId",
    "actualDeviceOsVersion": "deviceOsVersion",
    "actualSize": "size",
    "sdkVersion": "version",
    "actualLanguage": "language",
    "actualLatitude": "latitude",
    "actualLongitude": "longitude",
    "actualOsAndVersion": "osAndVersion",
    "actualRegion": "region",
    "actualCarrier": "carrier",
}

# Maps each enum-encoded feature to its source event field and enum labels.
_CODED_FEATURES = {
    "auctionTypeInt": ("auctionType", codes.AUCTION_TYPES),
    "connectionTypeInt": ("connectionType", codes.CONNECTION_TYPES),
    "inventoryTypeInt": ("inventoryType", codes.INVENTORY_TYPES),
    "locationTypeInt": ("iabLocationType", codes.LOCATION_TYPES),
}


@built_once
def is_ad_request() -> Column:
    """Return whether an event is an ad request logged by the server rather than the app SDK."""
    return (F.col("eventType") == codes.AD_REQUEST) & (
        F.col("sdkEvent") == F.lit(False)
    )


@built_once
def event_day_column() -> Column:
    """Return ``eventDay``, the UTC date of the event, regardless of its storage partition."""
    return event_day(F.col("eventTimestamp")).alias("eventDay")


@built_once
def context_features() -> tuple[Column, ...]:
    """Return the 36 context features in schema order, as aliased expressions over event fields."""
    derived = {
        "ageInt": lenient_int(F.col("age")),
        "dontTrack": F.col("dnt"),
        "genderBool": binary_flag(F.col("gender"), "M"),
        "deviceOsInt": binary_flag(F.col("deviceOs"), "Android").cast("int"),
        "storeCategory": fill_blank(first_element(F.col("storeCategories"))),
        "placmentId": F.col("networkInstancePlacementId"),
        **calendar_features(F.col("eventTimestamp")),
    }
    for feature, field in _TEXT_FEATURES.items():
        derived[feature] = fill_blank(F.col(field))
    for feature, (field, labels) in _CODED_FEATURES.items():
        derived[feature] = enum_code(F.col(field), labels)
    return tuple(
        derived[c].alias(c) if c in derived else F.col(c) for c in CONTEXT_COLUMNS
    )


def ad_requests(events: DataFrame) -> DataFrame:
    """Filter ``events`` to ad requests and add ``dateTime``, ``eventDay`` and calendar features.

    The event-time hour overwrites the log's partition column of the same name.
    """
    millis = F.col("eventTimestamp")
    return events.filter(is_ad_request()).withColumns(
        {
            "dateTime": event_time(millis),
            "eventDay": event_day(millis),
            **calendar_features(millis),
        }
    )


def request_features(events: DataFrame) -> DataFrame:
    """Select ``sessionId`` and the context features for every logged ad request."""
    return events.filter(is_ad_request()).select("sessionId", *context_features())


def live_request_features(requests: DataFrame) -> DataFrame:
    """Select ``sessionId``, ``eventTimestamp`` and the context features for pre-auction requests.

    Uses the same logic as `request_features` to avoid training-serving skew. The clearing price is
    omitted because it is not known yet.
    """
    context = dict(zip(CONTEXT_COLUMNS, context_features(), strict=True))
    del context["clearPrice"]
    return requests.select("sessionId", "eventTimestamp", *context.values())
