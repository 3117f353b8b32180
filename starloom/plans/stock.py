"""Stock analysis from movement lines: cost layers, out-of-stock periods, replacement chains and issue frequency.

One product may hold a large share of all movement lines. Running sums over a product's lines are therefore taken within
each of its days, on top of what the day opens with, and what follows works on blocks of a product, not on whole
products.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.codes import code_key
from starloom.plans.inventory import line_dealer, product_movements
from starloom.plans.purchasing import replacement_links
from starloom.session import stored

#: Movement lines of a product, about, that one block of its stock layers holds.
LAYER_LINES = 10_000
#: Consecutive product ids that are ranked together.
RANK_IDS = 100_000
#: Shares of all issues, in percent, that the most often issued products of classes A and B make up.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def _unit_ranges(lines: DataFrame, deal: Callable[..., DataFrame]) -> DataFrame:
    """Each line with the range of units that it moves, counted over its product's lines of the same kind.

    The first unit of a product's first line, by time and line id, is number 0. The units that only one kind has get a line
    without an id on the other side. ``block_units`` is how many units a block of the product has.
    """
    kind = ["product", "is_issue"]
    by_day, product = Window.partitionBy(*kind).orderBy("day"), Window.partitionBy("product")
    # counting line ids takes the same columns as the lines below, so that both share one scan and one shuffle
    days = deal(lines, *kind, "day").groupBy(*kind, "day").agg(F.sum("units").alias("moved"), F.count("IdDetGuia").alias("lines"))
    issued, received = (F.coalesce(F.sum(F.when(F.col("is_issue") == is_issue, F.col("moved"))).over(product), F.lit(0)) for is_issue in (True, False))
    days = deal(days, "product").withColumns({
        "units": F.coalesce(F.sum("moved").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "nth": F.row_number().over(by_day)}) \
        .withColumns({"issued": issued, "received": received, "lines": F.greatest(F.sum("lines").over(product), F.lit(1))})
    total = F.greatest("issued", "received")
    # the first day of the kind with more units also brings the other kind's missing ones
    brings_rest = (F.col("nth") == 1) & F.when(F.col("is_issue"), F.col("issued") > F.col("received")).otherwise(F.col("received") > F.col("issued"))
    opening = days.select(
        *kind, "day", "units", F.lit(False).alias("is_line"), F.ceil(total / F.ceil(F.col("lines") / LAYER_LINES)).cast("long").alias("block_units"),
        F.when(brings_rest, F.least("issued", "received")).alias("rest_start"), F.when(brings_rest, total).alias("rest_end"))
    # each day begins with the row that brings what it opens with
    so_far = Window.partitionBy(*kind, "day").orderBy("is_line", "FCHMOV", "IdDetGuia")
    rows = deal(lines.withColumn("is_line", F.lit(True)).unionByName(opening, allowMissingColumns=True), *kind, "day") \
        .withColumns({"end": F.sum("units").over(so_far), "block_units": F.max("block_units").over(so_far)})
    line_or = lambda line, rest: F.when(F.col("is_line"), line).otherwise(rest)
    return rows.where("is_line or rest_end is not null").select(
        "product", "block_units", line_or(F.col("is_issue"), ~F.col("is_issue")).alias("is_issue"), line_or(F.col("day"), None).alias("day"),
        "IdDetGuia", line_or(F.col("end") - F.col("units"), F.col("rest_start")).alias("start"), line_or(F.col("end"), F.col("rest_end")).alias("end"))


def _unit_ranges_in_one_block(lines: DataFrame) -> DataFrame:
    """What ``_unit_ranges`` returns, for products with few lines. All lines of a product lie in one task, which sorts them once."""
    so_far = Window.partitionBy("product").orderBy("is_issue", "FCHMOV", "IdDetGuia")
    all_lines = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    units_of = lambda is_issue, window: F.coalesce(F.sum(F.when(F.col("is_issue") == is_issue, F.col("units"))).over(window), F.lit(0))
    rows = lines.withColumns({
        "issued": units_of(True, all_lines), "received": units_of(False, all_lines), "nth": F.row_number().over(so_far),
        "end": F.when(F.col("is_issue"), units_of(True, so_far)).otherwise(units_of(False, so_far))})
    line = F.struct("is_issue", "day", "IdDetGuia", (F.col("end") - F.col("units")).alias("start"), "end")
    total = F.greatest("issued", "received")
    rest = F.struct((F.col("issued") < F.col("received")).alias("is_issue"), F.lit(None).cast("date").alias("day"),
                    F.lit(None).cast("long").alias("IdDetGuia"), F.least("issued", "received").alias("start"), total.alias("end"))
    # the product's first line also brings the units that one kind lacks
    brings_rest = (F.col("nth") == 1) & (F.col("issued") != F.col("received"))
    return rows.select("product", total.alias("block_units"), F.inline(F.when(brings_rest, F.array(line, rest)).otherwise(F.array(line))))


def _layers(ranges: DataFrame, deal: Callable[..., DataFrame]) -> DataFrame:
    """Layers where unit ranges of issues and of receipts meet. Both are cut at block borders."""
    first, last = F.expr("start div block_units"), F.expr("(end - 1) div block_units")
    pieces = ranges.withColumn("block", F.explode(F.sequence(first, last)))
    pieces = pieces.withColumns({"start": F.greatest("start", F.col("block") * F.col("block_units")),
                                 "end": F.least("end", (F.col("block") + 1) * F.col("block_units"))})
    along = Window.partitionBy("product", "block").orderBy("start")
    line = F.struct("IdDetGuia", "day", "end")
    latest = lambda is_issue: F.last(F.when(F.col("is_issue") == is_issue, line), ignorenulls=True).over(
        along.rowsBetween(Window.unboundedPreceding, 0))
    layers = deal(pieces, "product", "block").select("product", "start", latest(True).alias("issue"), latest(False).alias("receipt"),
                           F.lead("start").over(along).alias("next"))
    layers = layers.withColumn("units", F.coalesce("next", "issue.end", "receipt.end") - F.col("start")).where("units > 0")
    layers = layers.select("product", F.col("issue.IdDetGuia").alias("issue_line"), F.col("receipt.IdDetGuia").alias("receipt_line"),
                           F.datediff("issue.day", "receipt.day").alias("age_days"), "units")
    return deal(layers, "issue_line", "receipt_line").groupBy("product", "issue_line", "receipt_line", "age_days") \
        .agg(F.sum("units").alias("units")) \
        .select("product", "issue_line", "receipt_line", (F.col("units").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("quantity"),
                "age_days")


def stock_layers_fifo(movement_lines: DataFrame, notes: DataFrame) -> DataFrame:
    """Which receipts each issue consumed, the first unit issued being the first received.

    Units are hundredths of a quantity. Issues beyond all receipts have no receipt line, received units not issued yet have no
    issue line. Receipts and issues of a product are laid along the same units, and each place where a line begins starts a
    new layer. Most products have few lines, which are dealt over the tasks once, by product. Those with more than
    ``LAYER_LINES`` are cut into blocks; nothing of theirs is joined by product, so that the blocks lie in many tasks.
    """
    deal = line_dealer(movement_lines)
    busy = stored(movement_lines.groupBy(code_key("Y10001").alias("busy")).agg(F.count("*").alias("lines"))
                  .where(F.col("lines") > LAYER_LINES).select("busy"), "busy-products")

    def lines(join: str) -> DataFrame:
        some = movement_lines.join(busy, code_key("Y10001") == F.col("busy"), join)
        return product_movements(some, notes, deal).where("movement != 0").select(
            "product", "day", "FCHMOV", "IdDetGuia", (F.col("movement") < 0).alias("is_issue"), (F.abs("movement") * 100).cast("long").alias("units"))

    in_place = lambda frame, *keys: frame
    # each task of the products with few lines sorts them twice and then sums up layers
    return _layers(_unit_ranges_in_one_block(deal(lines("left_anti"), "product", held=4)), in_place) \
        .unionByName(_layers(_unit_ranges(lines("left_semi"), deal), deal))


def stockout_periods(movement_lines: DataFrame, notes: DataFrame) -> DataFrame:
    """From which day to which day a product's closing balance was zero or less, and the lowest one.

    A day without lines keeps the balance of the day before. A period that has not ended has no last day.
    """
    deal = line_dealer(movement_lines)
    lines = product_movements(movement_lines, notes, deal)
    days = deal(lines, "product", "day").groupBy("product", "day").agg(F.sum("movement").alias("moved"))
    by_day = Window.partitionBy("product").orderBy("day")
    closing = deal(days, "product").withColumn("balance", F.sum("moved").over(by_day)).where("day is not null") \
        .withColumn("out", F.col("balance") <= 0)
    begins = F.col("out") != F.coalesce(F.lag("out").over(by_day), ~F.col("out"))
    stretches = closing.withColumn("stretch", F.sum(begins.cast("int")).over(by_day)) \
        .groupBy("product", "stretch", "out").agg(F.min("day").alias("first_day"), F.min("balance").alias("lowest_balance"))
    next_day = F.lead("first_day").over(Window.partitionBy("product").orderBy("stretch"))
    return stretches.withColumn("last_day", F.date_sub(next_day, 1)).where("out").select(
        "product", "first_day", "last_day", F.col("lowest_balance").cast("decimal(28,2)").alias("lowest_balance"))


def _chain_ends(movement_lines: DataFrame) -> DataFrame:
    """line, origin and hops of every line that replaces another, by pointer doubling.

    In each step every pointer is replaced by its target's, so the number of steps grows with the logarithm of the longest
    chain. When a step finishes no more lines, those left lead into a circle; they have no origin.
    """
    known = movement_lines.select(F.col("IdDetGuia").alias("to"))
    pointers = movement_lines.select(F.col("IdDetGuia").alias("line"), F.col("IdDetGuiaExt").alias("to")).join(known, "to", "left_semi")
    more = pointers.select(F.col("line").alias("more"))
    pointers = stored(pointers.join(more, F.col("to") == F.col("more"), "left").select(
        "line", "to", F.lit(1).cast("long").alias("hops"), F.col("more").isNull().alias("ended")), "replacements")
    open_lines, before = pointers.where("not ended").count(), None
    while open_lines and open_lines != before:
        onward = pointers.toDF("to", "next", "more_hops", "next_ended")
        moved = pointers.where("not ended").join(onward, "to").select(
            "line", F.col("next").alias("to"), (F.col("hops") + F.col("more_hops")).alias("hops"), F.col("next_ended").alias("ended"))
        pointers = stored(pointers.where("ended").unionByName(moved), "replacements")
        before, open_lines = open_lines, pointers.where("not ended").count()
    return pointers.where("ended").select("line", F.col("to").alias("origin_line"), F.col("hops").cast("int").alias("hops"))


def replacement_origins(movement_lines: DataFrame, notes: DataFrame) -> DataFrame:
    """Each inbound replacement line with the first line of its chain of replacements, and that line's order line.

    A chain that comes back to one of its lines has no origin.
    """
    origins = _chain_ends(movement_lines).join(
        movement_lines.select(F.col("IdDetGuia").alias("origin_line"), F.col("SEQLIQ").alias("origin_seqliq")), "origin_line", "left")
    links = replacement_links(movement_lines, notes).select("IdDetGuia", "Y10079")
    return links.join(origins, links["IdDetGuia"] == origins["line"], "left") \
        .select("IdDetGuia", "origin_line", "origin_seqliq", "hops", "Y10079")


def _before(value: str, keys: list[str], order: str) -> Column:
    """Sum of a value over the rows before this one."""
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def product_abc_class(products: DataFrame, movement_lines: DataFrame, notes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Products by how often they were issued in the twelve months before ``as_of``, and their class.

    Products are ranked by issue lines, then by id. The ranking is put together from counts: of products with more
    issues, of blocks of smaller ids with as many, and of smaller ids in the same block. So no task sorts all products.
    """
    end = F.to_date(F.lit(str(as_of)))
    recent = movement_lines.where((F.col("FCHMOV") >= F.add_months(end, -12).cast("timestamp_ntz")) & (F.col("FCHMOV") < end.cast("timestamp_ntz")))
    issues = recent.join(notes.where(code_key("Y10004") == "S").select("IdCabGuia"), "IdCabGuia") \
        .groupBy(code_key("Y10001").alias("code")).agg(F.count("*").alias("issue_lines"))
    counted = products.select("SEQMA04", "Y04001", code_key("Y04001").alias("code")).join(issues, "code", "left").select(
        "SEQMA04", "Y04001", F.coalesce("issue_lines", F.lit(0)).alias("issue_lines"), F.floor(F.col("SEQMA04") / RANK_IDS).alias("ids"))
    blocks = counted.groupBy("issue_lines", "ids").agg(F.count("*").alias("products"))
    levels = blocks.groupBy("issue_lines").agg((F.sum("products") * F.col("issue_lines")).alias("all")) \
        .withColumn("fewer_first", -F.col("issue_lines"))
    levels = levels.select("issue_lines", _before("all", [], "fewer_first").alias("above"),
                           F.sum("all").over(Window.partitionBy()).alias("total"))  # one row for each number of issues
    blocks = blocks.select("issue_lines", "ids", _before("products", ["issue_lines"], "ids").alias("smaller")).join(levels, "issue_lines")
    place = F.row_number().over(Window.partitionBy("issue_lines", "ids").orderBy("SEQMA04")) - 1
    ranked = counted.withColumn("place", place).join(blocks, ["issue_lines", "ids"]) \
        .withColumn("lines_ahead", F.col("above") + F.col("issue_lines") * (F.col("smaller") + F.col("place")))
    share = lambda percent: 100 * F.col("lines_ahead") < percent * F.col("total")
    return ranked.select("SEQMA04", "Y04001", "issue_lines", "lines_ahead", F.when(F.col("issue_lines") == 0, "C")
                         .when(share(CLASS_A_PERCENT), "A").when(share(CLASS_B_PERCENT), "B").otherwise("C").alias("abc_class"))
