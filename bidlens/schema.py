"""Schemas of the input and output tables, and column groups of the flat bid table."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable fields appended."""
    return StructType(schema.fields + struct_of(**fields).fields)


LISTED_BID_SCHEMA = struct_of(
    advertiserDomain=TEXT_LIST,
    campaignID=TEXT,
    creativeID=TEXT,
    seatId=TEXT,
    networkId=LONG,
    price=DOUBLE,
    rank=LONG,
    networkInstancePlacementId=LONG,
    responseStatus=TEXT,
)

# The 77 fields of an auction event, in the order in which the exchange logs them.
EVENT_SCHEMA = struct_of(
    sessionId=LONG,
    adFormat=LONG,
    GDPRConsent=BOOLEAN,
    adNetworkId=LONG,
    adomain=TEXT_LIST,
    age=TEXT,
    auctionType=TEXT,
    audiences=TEXT_LIST,
    bidOccurrences=LONG,
    bidResponses=LONG,
    bidRequests=LONG,
    bids=ArrayType(LISTED_BID_SCHEMA),
    billable=BOOLEAN,
    brandName=TEXT,
    bundleId=TEXT,
    carrier=TEXT,
    city=TEXT,
    clearPrice=DOUBLE,
    connectionType=TEXT,
    contentId=LONG,
    correctModelName=TEXT,
    countryCode=TEXT,
    creativeId=TEXT,
    dealId=TEXT,
    deviceIDType=TEXT,
    deviceId=TEXT,
    deviceOs=TEXT,
    deviceOsVersion=TEXT,
    display=BOOLEAN,
    distributorId=LONG,
    dnt=BOOLEAN,
    environment=TEXT,
    eventTimestamp=LONG,
    eventType=TEXT,
    extractedCampaignId=TEXT,
    fee=DOUBLE,
    floorPrice=DOUBLE,
    gender=TEXT,
    hbAdaptor=TEXT,
    iABCategories=TEXT_LIST,
    iaGross=DOUBLE,
    iaNet=DOUBLE,
    iabLocationType=TEXT,
    isOverriddenEcpmWinningNetwork=BOOLEAN,
    isRankOverride=BOOLEAN,
    language=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    mediationGross=DOUBLE,
    occurrences=LONG,
    osAndVersion=TEXT,
    publisherGross=DOUBLE,
    publisherId=LONG,
    publisherNet=DOUBLE,
    rtbFloorPrice=TEXT,
    region=TEXT,
    sdkEvent=BOOLEAN,
    seatId=TEXT,
    siteUrl=TEXT,
    size=TEXT,
    storeCategories=TEXT_LIST,
    table=TEXT,
    tpnId=TEXT,
    validBidResponses=LONG,
    version=TEXT,
    video=BOOLEAN,
    winBid=DOUBLE,
    winnerBidderGroup=TEXT,
    winningDemandNetworkRank=LONG,
    winningNetworkEcpmOriginal=DOUBLE,
    winAudience=TEXT,
    inventoryType=TEXT,
    networkInstancePlacementId=LONG,
    mediationSessionId=LONG,
    IP=TEXT,
    userAgent=TEXT,
    sum_offsets=LONG,
)

# ``day`` and ``hour`` are arrival-time partition columns and may differ from the event time.
LOG_SCHEMA = extend_schema(EVENT_SCHEMA, day=DATE, hour=INT)

# Deduplication key: records that match on these fields are the same event.
EVENT_IDENTITY = ("sessionId", "eventType", "sdkEvent", "eventTimestamp")

# Event fields available on a live request before its auction runs.
REQUEST_FIELDS = (
    "sessionId",
    "eventTimestamp",
    "adFormat",
    "GDPRConsent",
    "age",
    "auctionType",
    "bundleId",
    "carrier",
    "city",
    "connectionType",
    "contentId",
    "countryCode",
    "dealId",
    "deviceIDType",
    "deviceId",
    "deviceOs",
    "deviceOsVersion",
    "dnt",
    "floorPrice",
    "gender",
    "iabLocationType",
    "inventoryType",
    "language",
    "latitude",
    "longitude",
    "networkInstancePlacementId",
    "osAndVersion",
    "publisherId",
    "region",
    "size",
    "storeCategories",
    "version",
)
REQUEST_SCHEMA = StructType([EVENT_SCHEMA[name] for name in REQUEST_FIELDS])

MESSAGE_SCHEMA = struct_of(
    messageOffset=LONG,
    topicPartition=LONG,
    appendedAt=TIMESTAMP,
    messageKey=TEXT,
    payload=TEXT,
)

NETWORK_SCHEMA = struct_of(networkId=LONG, networkName=TEXT, bidderGroup=TEXT)

# Request context columns of a flat bid. The spelling ``placmentId`` is part of the table format.
CONTEXT_SCHEMA = struct_of(
    GDPRConsent=BOOLEAN,
    ageInt=INT,
    adFormat=LONG,
    dontTrack=BOOLEAN,
    auctionTypeInt=INT,
    connectionTypeInt=INT,
    genderBool=BOOLEAN,
    inventoryTypeInt=INT,
    actualCity=TEXT,
    actualCountryCode=TEXT,
    clearPrice=DOUBLE,
    floorPrice=DOUBLE,
    actualBundleId=TEXT,
    contentId=LONG,
    dealId=TEXT,
    actualDeviceIDType=TEXT,
    actualDeviceId=TEXT,
    deviceOsInt=INT,
    actualDeviceOsVersion=TEXT,
    actualSize=TEXT,
    storeCategory=TEXT,
    sdkVersion=TEXT,
    month=INT,
    dayOfMonth=INT,
    hour=INT,
    minute=INT,
    dayofweek=INT,
    locationTypeInt=INT,
    actualLanguage=TEXT,
    actualLatitude=TEXT,
    actualLongitude=TEXT,
    actualOsAndVersion=TEXT,
    publisherId=LONG,
    actualRegion=TEXT,
    actualCarrier=TEXT,
    placmentId=LONG,
)

FLAT_BID_SCHEMA = extend_schema(
    CONTEXT_SCHEMA,
    actualCampaignId=TEXT,
    actualCreativeId=TEXT,
    actualSeatId=TEXT,
    actualNetworkId=LONG,
    actualBidPrice=DOUBLE,
    actualResponseStatus=INT,
)

AUCTION_BID_SCHEMA = StructType(
    [*struct_of(sessionId=LONG, eventDay=DATE), *FLAT_BID_SCHEMA]
)

CONTEXT_COLUMNS = tuple(CONTEXT_SCHEMA.names)
FLAT_BID_COLUMNS = tuple(FLAT_BID_SCHEMA.names)

FLOOR = "floorPrice"
NETWORK = "actualNetworkId"
PRICE = "actualBidPrice"
STATUS = "actualResponseStatus"

FLAG_COLUMNS = ("GDPRConsent", "dontTrack", "genderBool")
MONEY_COLUMNS = ("clearPrice", FLOOR, PRICE)
UNENCODED_COLUMNS = (*FLAG_COLUMNS, *MONEY_COLUMNS, STATUS)
NUMERIC_FEATURES = ("clearPrice", FLOOR, STATUS)
SCALAR_FEATURES = (*FLAG_COLUMNS, *NUMERIC_FEATURES)
CATEGORY_COLUMNS = tuple(
    name for name in FLAT_BID_COLUMNS if name not in UNENCODED_COLUMNS
)
CONTEXT_CATEGORIES = tuple(name for name in CATEGORY_COLUMNS if name in CONTEXT_COLUMNS)

# These and the floor price are the only features available before a network is called. Flags are
# treated as categorical here so that unknown consent gets its own index.
PRE_BID_CATEGORIES = (*FLAG_COLUMNS, *CONTEXT_CATEGORIES, NETWORK)

TIME_FEATURES = ("month", "dayOfMonth", "hour", "minute", "dayofweek")
DEVICE_FEATURES = (
    "actualSize",
    "deviceOsInt",
    "actualDeviceOsVersion",
    "actualOsAndVersion",
    "actualDeviceIDType",
)


class SchemaMismatch(ValueError):
    """Raised when a table's expected fields are missing or have the wrong type."""


def check_schema(actual_schema: StructType, expected_schema: StructType) -> None:
    """Raise if an expected field is missing or has the wrong type. Extra fields are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name}: expected {expected}, found {actual_types.get(field.name, 'no such field')}"
        for field in expected_schema
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
