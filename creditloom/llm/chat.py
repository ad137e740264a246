r"""Format conversations for training and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one message, delimited by a separator token::

    <|im_start|>user\nfirst<|im_sep|>second<|im_end|>\n<|im_start|>assistant\nreply<|im_end|>\n

Text is escaped to prevent special token injection: wherever ``<`` and ``|`` are separated by zero
or more backslashes, one more backslash is inserted. All other text is unchanged.
"""

import hashlib
import re
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.joins import broadcast_or_salted_join
from creditloom.llm.tasks import Batches
from creditloom.operators.groups import value_counts
from creditloom.operators.ordered import SlicedWindow, sum_aggregate
from creditloom.sources.scratch import stage_as_parquet

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>\n"
TURN_SEPARATOR = "<|im_sep|>"
# A newline terminates the role, so newlines within a role are encoded as this token.
ROLE_LINE_BREAK = "<|im_nl|>"

_SPANS_TYPE = "array<struct<start: int, length: int>>"
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_HASH_COLUMNS = {"said": "turns_sha256", "loss": "loss_sha256"}
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, loss_chars long, formatted_chars long,"
    " turns_sha256 string, loss_sha256 string"
)


def escape(text: Column) -> Column:
    """Escape any sequence that could be parsed as a special token."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(
    turns_df: DataFrame,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one string per conversation.

    Returns ``conv_id``, ``part``, ``is_whole``, ``formatted`` and ``loss_spans``. The spans cover
    exactly the text of the ``trained_roles``, as zero-based code point offsets into ``formatted``.
    Conversations are split into parts of at most ``turns_per_part`` turns, so no task collects an
    unbounded conversation. Parts are numbered from 0, and ``is_whole`` is true if there is only one.

    Null texts and roles are treated as empty. Null turn numbers sort first, ties are broken by role
    and then text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form
    one conversation.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    df = turns_df.select("conv_id", F.struct("turn", role, text).alias("turn"))
    return (
        _collect_sorted_parts(df, turns_per_part)
        .withColumn("firsts", _message_start_indices(F.col("turns")))
        .withColumn(
            "messages", _group_turns_into_messages(F.col("turns"), F.col("firsts"))
        )
        .select(
            "conv_id",
            "part",
            "is_whole",
            F.array_join(F.transform("messages", _render_message), "").alias(
                "formatted"
            ),
            _loss_spans(F.col("messages"), trained_roles).alias("loss_spans"),
        )
    )


def _collect_sorted_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Collect a sorted ``turns`` array for each ``conv_id`` and ``part``."""
    single_part_aggs = (
        F.lit(0).cast("long").alias("part"),
        F.lit(True).alias("is_whole"),
        F.sort_array(F.collect_list("turn")).alias("turns"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = df.withColumn("key", F.struct("conv_id"))
    long_keys_df = stage_as_parquet(
        value_counts(keyed_df, ["key"]).filter(F.col("total") > part_size)
    )
    if long_keys_df.isEmpty():
        return df.groupBy("conv_id").agg(*single_part_aggs)
    single_part_df = (
        broadcast_or_salted_join(keyed_df, long_keys_df, ["key"], "left_anti")
        .groupBy("conv_id")
        .agg(*single_part_aggs)
    )
    return single_part_df.union(
        _split_into_parts(
            broadcast_or_salted_join(keyed_df, long_keys_df, ["key"], "left_semi"),
            part_size,
        )
    )


def _split_into_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Number turns across tasks and split them into parts. Duplicate rows may span several parts."""
    distinct_df = stage_as_parquet(value_counts(df, ["conv_id", "turn"], "copies"))
    window = SlicedWindow.fit(distinct_df, ["conv_id"], ["turn"])
    start = F.col("first")
    end = F.col("first") + F.col("copies")
    part = F.col("part")
    copies_in_part = (
        F.least(end, (part + 1) * part_size) - F.greatest(start, part * part_size)
    ).cast("int")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", copies_in_part.alias("here")))
    )
    repeated_turns = F.transform(sorted_turns, lambda x: F.array_repeat(x.turn, x.here))
    return (
        window.with_earlier(distinct_df, first=sum_aggregate(F.col("copies")))
        .withColumn(
            "part",
            F.explode(
                F.sequence(F.floor(start / part_size), F.floor((end - 1) / part_size))
            ),
        )
        .groupBy("conv_id", "part")
        .agg(F.lit(False).alias("is_whole"), F.flatten(repeated_turns).alias("turns"))
    )


def _message_start_indices(turns: Column) -> Column:
    """Return the index of the first turn in each run of turns with the same role."""

    def append_if_new_role(acc: Column, index: Column) -> Column:
        is_same_role = F.get(turns, index - 1).role == turns[index].role
        return F.when(is_same_role, acc).otherwise(F.array_append(acc, index))

    indices = F.sequence(F.lit(0), F.size(turns) - 1)
    return F.aggregate(indices, F.array().cast("array<int>"), append_if_new_role)


def _group_turns_into_messages(turns: Column, starts: Column) -> Column:
    """Group consecutive same-role turns into messages with a ``header`` and escaped ``texts``."""

    def build_message(start: Column, message_index: Column) -> Column:
        end = F.coalesce(F.get(starts, message_index + 1), F.size(turns))
        role = turns[start].role
        escaped_role = F.replace(escape(role), F.lit("\n"), F.lit(ROLE_LINE_BREAK))
        header = F.concat(F.lit(MESSAGE_START), escaped_role, F.lit("\n"))
        texts = F.transform(
            F.sequence(start, end - 1), lambda index: escape(turns[index].text)
        )
        return F.struct(
            role.alias("role"), header.alias("header"), texts.alias("texts")
        )

    return F.transform(starts, build_message)


def _render_message(message: Column) -> Column:
    return F.concat(
        message.header, F.array_join(message.texts, TURN_SEPARATOR), F.lit(MESSAGE_END)
    )


def _loss_spans(messages: Column, trained_roles: Sequence[str]) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def accumulate_message(state: Column, message: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            span = F.struct(acc.position.alias("start"), F.length(text).alias("length"))
            spans = F.when(
                message.role.isin(*trained_roles), F.array_append(acc.spans, span)
            )
            return make_state(
                acc.position + F.length(text) + len(TURN_SEPARATOR),
                spans.otherwise(acc.spans),
            )

        return F.aggregate(
            message.texts,
            make_state(state.position + F.length(message.header), state.spans),
            accumulate_text,
            lambda acc: make_state(
                acc.position - len(TURN_SEPARATOR) + len(MESSAGE_END), acc.spans
            ),
        )

    return F.aggregate(
        messages, make_state(F.lit(0), F.array().cast(_SPANS_TYPE)), accumulate_message
    ).spans


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with ``role`` and ``text``."""

    def parse_message(role_and_body: Column) -> Column:
        role = unescape(
            F.replace(role_and_body[0], F.lit(ROLE_LINE_BREAK), F.lit("\n"))
        )
        return F.transform(
            F.split(role_and_body[1], re.escape(TURN_SEPARATOR)),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    message_pattern = f"(?s){re.escape(MESSAGE_START)}(.*?){re.escape(MESSAGE_END)}"
    messages = F.regexp_extract_all(formatted, F.lit(message_pattern))
    split_messages = F.transform(messages, lambda x: F.split(x, "\n", 2))
    return F.flatten(F.transform(split_messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of the loss spans, in order and without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substring(formatted, span.start + 1, span.length)),
    )
    return F.array_join(texts, "")


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Parse each formatted conversation and compute its size metrics and SHA-256 digests.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline, and
    ``loss_sha256`` covers the text under the loss mask. Spark's ``sha2`` needs its entire input in
    one value, so multi-part conversations are hashed incrementally in Python instead.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = parts_df.withColumn("turns", parse_turns(F.col("formatted"))).select(
        "conv_id",
        "part",
        "is_whole",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("said"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    parsed_df = parsed_df.withColumn("loss_chars", F.length("loss").cast("long"))
    single_part_df = parsed_df.filter("is_whole").select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part_df = parsed_df.filter(~F.col("is_whole"))
    if multi_part_df.isEmpty():
        return single_part_df
    binary_df = multi_part_df.withColumns(
        {name: F.col(name).cast("binary") for name in _HASH_COLUMNS}
    )
    sorted_df = binary_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return single_part_df.unionByName(
        sorted_df.mapInArrow(_iter_digests, _DIGEST_SCHEMA)
    )


def _iter_digests(batches: Batches) -> Batches:
    """Yield one ``_DIGEST_SCHEMA`` row per conversation, given rows sorted by id and part."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals, hashers = dict.fromkeys(_SUM_COLUMNS, 0), {
            name: hashlib.sha256() for name in _HASH_COLUMNS
        }
        for part in conv_parts:
            for name in _SUM_COLUMNS:
                totals[name] += part[name]
            for name in _HASH_COLUMNS:
                hashers[name].update(part[name])
        row = totals | {
            _HASH_COLUMNS[name]: hasher.hexdigest() for name, hasher in hashers.items()
        }
        key = pa.array([conv_id], pa.int64())
        yield pa.RecordBatch.from_pylist([row]).add_column(0, "conv_id", key)
