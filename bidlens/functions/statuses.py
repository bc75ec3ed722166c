"""Response status encoding, and predicates on the status column of flat bids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.codes import LAST_BID_STATUS, RESPONSE_STATUSES, STATUS_CODES
from bidlens.functions.values import label_index
from bidlens.schema import STATUS


def response_status_code(status: Column) -> Column:
    """Map a status name to its code (0 to 11), or to null if it is unrecognized."""
    return label_index(status, RESPONSE_STATUSES)


def has_status(*statuses: str) -> Column:
    """Check whether a flat bid has one of the given statuses; null if its status is unknown."""
    return F.col(STATUS).isin([STATUS_CODES[status] for status in statuses])


def made_bid() -> Column:
    """Check whether the network responded with a bid; null if the status is unknown."""
    return F.col(STATUS).between(0, LAST_BID_STATUS)
