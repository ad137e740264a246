"""Join cleaned loans with their repayments, borrowers and borrower credit histories.

The query is defined in SQL so it can be stored as a catalog view. Reports run the same SQL over
DataFrames. Joins on hot keys are salted as in ``operators.skew``. Reports use precomputed hot keys.
The view's underlying data can change, so it detects them at query time by sampling the key
columns.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone
from functools import partial
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.datasets import LOAN_BOOK_DATASETS, MEMBER_DATASETS, Datasets
from creditloom.cleaning.repayments import clean_repayments
from creditloom.concurrency import run_concurrently
from creditloom.functions.keys import pack_key, unpack_key
from creditloom.operators.hot_keys import (
    MIN_SAMPLED_ROWS,
    piece_count,
    salt_count_sql,
    sample_fraction,
)
from creditloom.operators.skew import salt_hash_sql
from creditloom.publishing.tables import (
    CLEANED_TABLES,
    VALID_TABLES,
    read_published_datasets,
)
from creditloom.quality.book_skew import BookSkew
from creditloom.schemas import CLEANED_SCHEMAS
from creditloom.servicing.repayments import LatestUpdateStore, apply_repayment_updates
from creditloom.sources import markers
from creditloom.sources.catalog import (
    create_or_replace_view,
    qualify_table_name,
    read_published,
    replace_table,
)
from creditloom.sources.lake import Lake

VIEW = "consolidated_loans"
SNAPSHOT = "loan_snapshot"

# A single aggregation merges each member's rows and excludes members with duplicates. Each column
# is aggregated separately to allow column pruning. Grouping by the join keys avoids a second shuffle
# of the members, and lets Spark eliminate the join when no member columns are selected. Hot members
# are pre-aggregated, then replicated once per salt value.
_MERGE_AND_SALT_MEMBERS_SQL = Template("""
member_rows AS ($member_rows),
hot_members AS (
    SELECT min(dataset) AS any_dataset, member_id, $member_values, pieces
    FROM member_rows
    WHERE pieces > 1
    GROUP BY member_id, pieces
    HAVING greatest($row_counts) = 1
),
cut_members AS (
    SELECT member_id, piece, $member_values
    FROM (
        SELECT *, 0L AS piece FROM member_rows WHERE pieces = 1
        UNION ALL
        SELECT *, explode(sequence(0L, pieces - 1)) FROM hot_members
    )
    GROUP BY member_id, piece
    HAVING greatest($row_counts) = 1
)""")
_SALT_MEMBERS_SQL = Template("""
cut_members AS (
    SELECT * EXCEPT (pieces), explode(sequence(0L, pieces - 1)) AS piece FROM ($members)
)""")

# Hot loan IDs are salted on a grid: loans by row and repayments by column, so each pair matches in
# exactly one cell. A loan is emitted as unmatched only if no grid column has a repayment for it.
_CONSOLIDATED_SQL = Template("""
WITH $hot_keys $cut_members,
cut_loans AS (
    SELECT *, pmod(lot, grid_rows) AS grid_row,
        explode(sequence(0L, grid_columns - 1)) AS grid_column
    FROM ($loans)
),
cut_repayments AS (
    SELECT loan_id, $repayment_values, true AS paid,
        explode(sequence(0L, grid_rows - 1)) AS grid_row, pmod(lot, grid_columns) AS grid_column
    FROM ($repayments)
)
SELECT loan_id, member_id, $values
FROM (
    SELECT *, (pmod(lot, pieces) + grid_column) % pieces AS piece
    FROM cut_loans LEFT JOIN cut_repayments USING (loan_id, grid_row, grid_column)
    WHERE paid OR (grid_column = 0 AND NOT $has_hot_repayments)
)
LEFT JOIN cut_members USING (member_id, piece)
""")

# Each hot-key table has fewer than piece_count rows, so it is safe to broadcast.
_FREQUENT_KEYS_SQL = Template("""
SELECT xxhash64($key) AS hot_key, ceil(count(*) * $piece_count / max(sampled)) AS count
FROM (SELECT $key, (SELECT count(*) FROM $sample) AS sampled FROM $sample)
GROUP BY $key
HAVING count(*) > $least_rows AND count(*) * $piece_count > max(sampled)
""")
_HOT_KEYS_SQL = Template("""
loan_sample AS (SELECT * FROM {loans} WHERE $is_sampled),
repayment_sample AS (SELECT * FROM {repayments} WHERE $is_sampled),
hot_grid_rows AS ($ids_in_loans),
hot_grid_columns AS ($ids_in_repayments),
hot_pieces AS (
    SELECT hot_key, max(count) AS count
    FROM (
        $members_in_loans
        UNION ALL
        SELECT /*+ BROADCAST(hot) */ xxhash64(member_id), count
        FROM {loans} JOIN hot_grid_columns AS hot ON xxhash64(loan_id) = hot_key
        WHERE loan_id IS NOT NULL
    )
    GROUP BY hot_key
    ORDER BY count DESC, hot_key
    LIMIT $piece_count
),
""")

# Unlike a partition ID, the file name and row index allow predicate pushdown and produce the same
# sample on both sides of a join.
_STORED_ROW_SALT_HASH_SQL = "xxhash64(_metadata.file_name, _metadata.row_index)"
_SALT_COUNT_KEYS = {
    "grid_rows": "loan_id",
    "grid_columns": "loan_id",
    "pieces": "member_id",
}
_NON_VALUE_COLUMNS = ("loan_id", "member_id", "ingest_date")
_VALUE_COLUMNS = {
    name: [
        column
        for column in CLEANED_SCHEMAS[name].names
        if column not in _NON_VALUE_COLUMNS
    ]
    for name in LOAN_BOOK_DATASETS
}
_MEMBER_VALUE_COLUMNS = [
    column for name in MEMBER_DATASETS for column in _VALUE_COLUMNS[name]
]


def _member_rows_sql(name: str) -> str:
    """Build a SELECT for one member dataset, with nulls for the columns of the other two."""
    select_exprs = (
        column if column in _VALUE_COLUMNS[name] else f"NULL AS {column}"
        for column in _MEMBER_VALUE_COLUMNS
    )
    return f"SELECT '{name}' AS dataset, member_id, {', '.join(select_exprs)} FROM {{{name}}}"


def _build_consolidated_sql(
    with_salt_counts: Callable[..., str],
    salt_hashes: Sequence[str],
    has_hot_repayments: str,
    hot_key_ctes: str = "",
    *,
    merged: bool = False,
) -> str:
    """Build the consolidated query with a placeholder for each dataset.

    ``with_salt_counts`` returns SQL that adds the named salt count columns to a table.
    ``salt_hashes`` are the SQL expressions used to salt loans and repayments. If ``merged`` is set,
    a single 'members' placeholder for pre-merged members replaces the three member datasets.
    """
    loans, repayments = (
        f"(SELECT *, {salt_hash} AS lot FROM {{{name}}})"
        for name, salt_hash in zip(LOAN_BOOK_DATASETS, salt_hashes)
    )
    if merged:
        salted_members = _SALT_MEMBERS_SQL.substitute(
            members=with_salt_counts("{members}", "pieces")
        )
    else:
        member_rows = "\nUNION ALL ".join(map(_member_rows_sql, MEMBER_DATASETS))
        salted_members = _MERGE_AND_SALT_MEMBERS_SQL.substitute(
            member_rows=with_salt_counts(f"({member_rows})", "pieces"),
            member_values=", ".join(
                f"max({column}) AS {column}" for column in _MEMBER_VALUE_COLUMNS
            ),
            row_counts=", ".join(
                f"count_if(dataset = '{name}')" for name in MEMBER_DATASETS
            ),
        )
    return _CONSOLIDATED_SQL.substitute(
        hot_keys=hot_key_ctes,
        cut_members=salted_members,
        loans=with_salt_counts(loans, *_SALT_COUNT_KEYS),
        repayments=with_salt_counts(repayments, "grid_rows", "grid_columns"),
        repayment_values=", ".join(_VALUE_COLUMNS["repayments"]),
        values=", ".join(
            column for columns in _VALUE_COLUMNS.values() for column in columns
        ),
        has_hot_repayments=has_hot_repayments,
    )


def consolidate(
    cleaned: Datasets, skew: BookSkew, members: DataFrame | None = None
) -> DataFrame:
    """Left join loans to their repayments and borrower columns.

    Borrower columns are null for members with duplicates in any member dataset. If ``members`` is
    given, with one merged row per valid member, the member datasets are not read.
    """
    hot_keys = dict(
        zip(
            _SALT_COUNT_KEYS,
            (skew.ids_in_loans, skew.ids_in_repayments, skew.members_in_pairs),
        )
    )
    salt_counts = {
        name: salt_count_sql(hot_keys[name], [key])
        for name, key in _SALT_COUNT_KEYS.items()
    }

    def with_salt_counts(table: str, *names: str) -> str:
        return f"SELECT *, {', '.join(f'{salt_counts[name]} AS {name}' for name in names)} FROM {table}"

    hot_ids_sql = f"SELECT collect_set(loan_id) FROM {{repayments}} WHERE {salt_counts['grid_columns']} > 1"
    has_hot_repayments = (
        f"(array_contains(({hot_ids_sql}), loan_id) IS TRUE)"
        if hot_keys["grid_columns"]
        else "false"
    )
    salt_hashes = salt_hash_sql(["loan_id", "member_id"]), salt_hash_sql(
        ["total_payment_received"]
    )
    query = _build_consolidated_sql(
        with_salt_counts, salt_hashes, has_hot_repayments, merged=members is not None
    )
    return cleaned["loans"].sparkSession.sql(query, members=members, **cleaned)


def define_consolidated_view(lake: Lake) -> DataFrame:
    """Create and return a catalog view equivalent to ``consolidate`` over the published tables."""
    thresholds = {
        "piece_count": piece_count(lake.spark),
        "least_rows": MIN_SAMPLED_ROWS,
    }
    frequent_keys_sql = partial(_FREQUENT_KEYS_SQL.substitute, thresholds)
    hot_key_ctes = _HOT_KEYS_SQL.substitute(
        thresholds,
        is_sampled=f"({_STORED_ROW_SALT_HASH_SQL} >>> 32) < {round(sample_fraction(lake.spark) * 2**32)}",
        ids_in_loans=frequent_keys_sql(key="loan_id", sample="loan_sample"),
        ids_in_repayments=frequent_keys_sql(key="loan_id", sample="repayment_sample"),
        members_in_loans=frequent_keys_sql(key="member_id", sample="loan_sample"),
    )
    has_hot_repayments = "(grid_columns > 1 AND loan_id IS NOT NULL)"
    query = _build_consolidated_sql(
        _with_sampled_counts_sql,
        [_STORED_ROW_SALT_HASH_SQL] * 2,
        has_hot_repayments,
        hot_key_ctes,
    )
    tables = {
        name: qualify_table_name(lake, table) for name, table in CLEANED_TABLES.items()
    }
    return create_or_replace_view(lake, VIEW, query.format(**tables))


def _with_sampled_counts_sql(table: str, *names: str) -> str:
    broadcast_tables = ", ".join(f"hot_{name}" for name in names)
    salt_counts = ", ".join(
        f"coalesce(hot_{name}.count, 1L) AS {name}" for name in names
    )
    joins = " ".join(
        f"LEFT JOIN hot_{name} ON xxhash64({_SALT_COUNT_KEYS[name]}) = hot_{name}.hot_key"
        for name in names
    )
    return f"SELECT /*+ BROADCAST({broadcast_tables}) */ own.*, {salt_counts} FROM {table} AS own {joins}"


def read_valid_members(lake: Lake) -> DataFrame:
    """Return one merged row per non-quarantined member, with packed keys.

    The source tables are bucketed by member and have no duplicates, so no shuffle is needed.
    """
    valid_datasets = {
        name: read_published(lake, table)
        .filter(F.isnotnull("member_id"))
        .drop("ingest_date")
        for name, table in VALID_TABLES.items()
    }
    # Cleaning emits record details for every credit history, so the left join drops no delinquencies.
    histories = valid_datasets["record_details"].join(
        valid_datasets["delinquencies"], "member_id", "left"
    )
    return _pack_member_id(
        valid_datasets["customers"].join(histories, "member_id", "full")
    )


def _pack_member_id(df: DataFrame) -> DataFrame:
    return df.withColumn("member_id", pack_key(F.col("member_id")))


def _read_packed_datasets(lake: Lake, names: Sequence[str]) -> dict[str, DataFrame]:
    markers.require_complete(lake.spark, map(lake.cleaned, names))
    return {
        name: _pack_member_id(df)
        for name, df in read_published_datasets(lake, names).items()
    }


def refresh_snapshots(
    lake: Lake,
    raw_repayments: DataFrame,
    updates: DataFrame,
    days: Sequence[date],
    members: DataFrame | None = None,
) -> None:
    """Run ``refresh_snapshot`` for each day in order, detecting hot keys only once."""
    skew = BookSkew.of(_read_packed_datasets(lake, ["loans"])["loans"], raw_repayments)
    for day in days:
        refresh_snapshot(
            lake, raw_repayments, updates, day, known_skew=skew, members=members
        )


def refresh_snapshot(
    lake: Lake,
    raw_repayments: DataFrame,
    updates: DataFrame,
    as_of: date,
    *,
    known_skew: BookSkew | None = None,
    members: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the snapshot table with the consolidated loans as of the start of a UTC day.

    Repayment updates received before that cutoff are applied, reading only those since the last
    refresh. All other data comes from the published tables. Member keys dominate the shuffle size,
    so they are packed for the joins.

    If the quarantine has run since those tables last changed, pass the result of
    ``read_valid_members`` as ``members`` to avoid merging them again.
    """
    cleaned = _read_packed_datasets(lake, ["loans", *MEMBER_DATASETS])
    member_id = F.col("member_id")
    day_start = datetime.combine(as_of, time(), timezone.utc)
    skew, latest_updates = run_concurrently(
        lake.spark,
        lambda: known_skew or BookSkew.of(cleaned["loans"], raw_repayments),
        lambda: LatestUpdateStore(lake).catch_up(updates, day_start),
    )
    cleaned["repayments"] = clean_repayments(
        apply_repayment_updates(raw_repayments, latest_updates, skew.ids_in_repayments)
    )
    snapshot = consolidate(cleaned, skew, members).withColumns(
        {"member_id": unpack_key(member_id), "as_of": F.lit(as_of)}
    )
    return replace_table(lake, SNAPSHOT, snapshot)
