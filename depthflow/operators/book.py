"""From topic records to typed price levels.

decode -> snapshots -> level_pairs -> book_levels is the parse path every
job shares.  Each step is a projection or a generator over one row, so the
whole path runs inside the scan's tasks with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from depthflow.functions.columns import element, symbol_from_key, to_float32
from depthflow.schemas import RECORD_KEY, SNAPSHOT


def decode(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Topic records to raw messages: payload text, record time, pair symbol.

    ``timestamp`` is the record time, the event time of every later job.
    ``symbol`` is the key as text, trimmed and upper-cased, null when empty.
    ``keep`` names further record columns to carry along (e.g. ``topic``).
    """
    return records.select(
        F.col("value").cast("string").alias("value"),
        "timestamp",
        symbol_from_key("key").alias("symbol"),
        "partition", "offset", *keep)


def with_message(df: DataFrame, text: str, schema: StructType, name: str = "message") -> DataFrame:
    """Add the struct ``name``: the column ``text`` typed by ``schema``.

    Field names match with case.  A field that is absent, null or of
    another type is null.  Text that is not exactly one complete JSON object,
    with nothing before or after it, gives a null struct: it is parsed as the
    first of two elements of an array, of which the second holds the text's
    checksum, so anything cut off or left over shows.

    The JSON is parsed exactly once per record: the parsed struct comes out
    of a one-element generator, and the optimizer cannot push a later
    filter on its fields below a generator, where it would re-parse the
    text once per reference.
    """
    value = F.col(text)
    end = F.crc32(value.cast("binary"))
    framed = F.concat(F.lit("["), value, F.lit(',{"_end":'), end.cast("string"), F.lit("}]"))
    parts = ArrayType(StructType([*schema.fields, StructField("_end", LongType())]))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def checked(both: Column) -> Column:
        first, last = F.get(both, F.lit(0)), F.get(both, F.lit(1))
        # A bare NaN or a broken number inside a field only nulls that field, so null fields call for a second look.
        missing = reduce(or_, [first[field].isNull() for field in schema.fieldNames()])
        return F.when((F.size(both) == 2) & (last["_end"] == end)
                      & (~missing | F.json_object_keys(value).isNotNull()),
                      F.struct(*[first[field].alias(field) for field in schema.fieldNames()]))

    return df.select("*", F.explode(F.transform(F.array(F.from_json(framed, parts, strict)), checked)).alias(name))


def messages(raw: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Raw messages with their text typed by ``schema``, as in ``with_message``."""
    return with_message(raw, "value", schema).select(
        "timestamp", "symbol", "partition", "offset", *keep, "message")


def snapshots(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw message text to typed snapshots; text that ``messages`` rejects nulls all fields."""
    return messages(raw, SNAPSHOT, keep).select(
        "timestamp", "symbol", "partition", "offset", *keep, "message.*")


def level_pairs(snaps: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per book position, pairing the i-th bid with the i-th ask.

    The shorter side is padded with nulls.  A snapshot with either side
    null yields no rows, even if the other side is large; an empty side
    counts as present.
    """
    zipped = snaps.select(
        "timestamp", "symbol", "partition", "offset", *keep, "lastUpdateId",
        F.posexplode(F.arrays_zip("bids", "asks")).alias("level", "_pair"))
    return zipped.select(
        "timestamp", "symbol", "partition", "offset", *keep, "lastUpdateId", "level",
        F.col("_pair.bids").alias("bid_entry"),
        F.col("_pair.asks").alias("ask_entry"))


def book_levels(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type each paired level: element 0 is the price, element 1 the quantity.

    Both become 32-bit floats; missing elements and non-numbers give null.
    """
    return pairs.select(
        "timestamp", "symbol", "partition", "offset", *keep, "lastUpdateId", "level",
        to_float32(element("bid_entry", 0)).alias("bids_p"),
        to_float32(element("bid_entry", 1)).alias("bids_q"),
        to_float32(element("ask_entry", 0)).alias("asks_p"),
        to_float32(element("ask_entry", 1)).alias("asks_q"))


def levels(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The level rows of topic records: decode, parse, pair and type."""
    return book_levels(level_pairs(snapshots(decode(records, keep), keep), keep), keep)


def drop_copies(df: DataFrame, enabled: bool = True) -> DataFrame:
    """One row per topic position when the input may hold capture copies.

    Copies at one (topic, partition, offset) are identical, so operators
    compute their small per-record result first and drop copies after:
    the shuffle then carries a few columns instead of whole payloads.
    """
    return df.dropDuplicates(list(RECORD_KEY)) if enabled else df


def top_of_book(snaps: DataFrame, copies: bool = False) -> DataFrame:
    """Level 0 of every snapshot as best bid and ask, with spread and mid price.

    Level 0 is the first entry as sent.  A record yields a row when both
    sides are present and at least one is non-empty, exactly when it has a
    level-0 row; no explode is needed for that.  ``copies`` drops capture
    copies after the per-record work.
    """
    has_level0 = (F.col("bids").isNotNull() & F.col("asks").isNotNull()
                  & (F.greatest(F.size("bids"), F.size("asks")) > 0))
    bid0, ask0 = element("bids", 0), element("asks", 0)
    tob = snaps.where(has_level0).select(
        "topic", "partition", "offset", "symbol", "timestamp", "lastUpdateId",
        to_float32(element(bid0, 0)).alias("best_bid"),
        to_float32(element(bid0, 1)).alias("best_bid_qty"),
        to_float32(element(ask0, 0)).alias("best_ask"),
        to_float32(element(ask0, 1)).alias("best_ask_qty"))
    tob = drop_copies(tob, copies)
    bid, ask = F.col("best_bid").cast("double"), F.col("best_ask").cast("double")
    return tob.select("*", (ask - bid).alias("spread"), ((ask + bid) / 2).alias("mid"))


def levels_per_snapshot(snaps: DataFrame, copies: bool = False) -> DataFrame:
    """Entries per side and level rows yielded, for snapshots with both sides."""
    return drop_copies(snaps.where(F.col("bids").isNotNull() & F.col("asks").isNotNull()).select(
        "topic", "partition", "offset", "symbol", "timestamp", "lastUpdateId",
        F.size("bids").alias("n_bids"), F.size("asks").alias("n_asks"),
        F.greatest(F.size("bids"), F.size("asks")).alias("n_levels")), copies)
