"""Surrogate key generation and binary key encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.schemas import LOAN_EXTRACT

# Borrower profile columns from the extract, in hash input order.
PROFILE_COLUMNS = (
    "emp_title",
    "emp_length",
    "home_ownership",
    "annual_inc",
    "zip_code",
    "addr_state",
    "grade",
    "sub_grade",
    "verification_status",
)
_SEPARATOR = "||"
_HEX_MARK, _TEXT_MARK = b"h", b"t"


def surrogate_key(*cols: Column) -> Column:
    """Return the hex SHA-256 of the concatenated non-null values. The key is never null."""
    return F.sha2(F.concat_ws(_SEPARATOR, *cols), 256)


def member_key() -> Column:
    """Derive ``member_id`` from an extract row's raw profile columns.

    The extract has no borrower ID, so the key identifies a profile rather than a person. Values are
    cast to their schema types first, so an income hashes as '52000.00' however it was loaded.
    """
    return surrogate_key(
        *(F.col(name).cast(LOAN_EXTRACT[name].dataType) for name in PROFILE_COLUMNS)
    )


def pack_key(key: Column) -> Column:
    """Encode any string key as binary, preserving nulls. Use ``unpack_key`` to decode it.

    Lowercase hex keys shrink by half, a saving that shuffle compression would not achieve.
    """
    hex_bytes = F.unhex(key)
    packed_text = F.concat(F.lit(_TEXT_MARK), key.cast("binary"))
    is_hex = F.lower(F.hex(hex_bytes)) == key
    return F.when(is_hex, F.concat(F.lit(_HEX_MARK), hex_bytes)).otherwise(packed_text)


def unpack_key(packed: Column) -> Column:
    """Decode the output of ``pack_key`` back to the original string."""
    is_hex = F.substring(packed, 1, 1) == F.lit(_HEX_MARK)
    payload = F.substr(packed, F.lit(2))
    return F.when(is_hex, F.lower(F.hex(payload))).otherwise(payload.cast("string"))
