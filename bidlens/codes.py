"""Ad exchange enumerations. Labels are matched exactly, and a label's code is its index."""

AD_REQUEST = "AD_REQUEST"
IMPRESSION = "IMPRESSION"

# Placeholder for null and empty strings in the flat bid table.
BLANK_LABEL = "None"

AUCTION_TYPES = ("First place price", "Second place price", "Fixed price")
CONNECTION_TYPES = ("UNKNOWN", "WIFI", "3G")
INVENTORY_TYPES = ("Video", "Display", "VideoAndDisplay", "None")
LOCATION_TYPES = ("GPS/Location Services", "IP Address", "User provided")

SECOND_PRICE_AUCTION = AUCTION_TYPES.index("Second place price")

# Possible outcomes of a call to an ad network.
RESPONSE_STATUSES = (
    "Won",
    "BelowFloorPrice",
    "LostOnPrice",
    "BlockedOnCampaign",
    "BlockedOnCreative",
    "BlockedCategory",
    "BlockedOnCreativeAttribute",
    "HTTPError",
    "Timeout",
    "NoBid",
    "Capped",
    "InvalidResponse",
)
STATUS_CODES = {status: code for code, status in enumerate(RESPONSE_STATUSES)}

# Codes up to and including this one mean the network placed a bid, regardless of the outcome.
LAST_BID_STATUS = STATUS_CODES["BlockedOnCreativeAttribute"]

# Statuses of calls that the exchange skipped.
SKIPPED_CALL_STATUSES = ("BidNetworkOutOptimization", "DemandQpsThrottling")

# Bidder groups and ad formats (display, video, PMN) that count as demand rather than mediation.
DEMAND_GROUPS = ("RTB", "Non-RTB", "PMN")
DEMAND_FORMATS = (1, 2, 4)

# IDs of the mediation networks.
MEDIATION_NETWORKS = (628, 629, 630, 631, 632, 633, 634, 635, 689)
