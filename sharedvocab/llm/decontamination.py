"""Find documents that hold benchmark items, also with numbers, names and units exchanged.

Texts become templates: a number, a name or a unit after a number turns into a placeholder of
its type. A capitalized word that begins a sentence counts as a name if the item has it within a
sentence too; documents are matched with it as a name and as a plain word. A window of template
words is hashed only where each two neighbours in it are neighbours in some item too, and then
matched by hash join. A match counts only if the slots of one of its occurrences are consistent:
wherever the item repeats a value, the document repeats its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharedvocab.llm.common import durable, let, narrow, read

WINDOW = 5
#: Share of an item's windows that a document must hold.
LEAST_HELD = 0.75
#: Share of slot pairs that may be explained by one value for each of the item's values.
LEAST_CONSISTENT = 0.75
_NAME, _NUMBER, _UNIT = "\u0001", "\u0002", "\u0003"
#: Marks a capitalized word of which its place does not tell whether it is a name.
_OPEN = "\u0004"
#: Slots of the table of neighbouring words, a byte each: 8 for each pair of the benchmark, within these bounds.
LEAST_SLOTS, MOST_SLOTS = 1 << 12, 1 << 18
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "mile", "miles", "mg", "g", "kg", "ton", "tons", "pound", "pounds",
         "ml", "l", "liter", "liters", "litre", "litres", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days",
         "week", "weeks", "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent"]


def _plain(text: Column, lines: bool) -> Column:
    """Words and their order, with names marked, punctuation gone and letters in lower case.

    Capitalized words that begin a sentence may be names and are marked as open, and so are those
    that begin a line, unless ``lines`` says that they go on with the sentence before.
    """
    # Each pattern begins with what is rare in a text, so that most places are passed at once; classes of one property are fast to test.
    space = r"[ \t\n\x0B\f\r]" if lines else r"[ \t\x0B\f]"
    marked = F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit(""))), rf"{space}(?<=[^.!?:;\s]\s){space}*+(?=\p{{Lu}}\p{{Ll}})", " " + _NAME)
    marked = F.regexp_replace(marked, r"([ \t\n\x0B\f\r])(?=[\p{P}\p{S}]*+\p{Lu}\p{Ll})", "$1" + _OPEN)
    return F.lower(F.regexp_replace(F.regexp_replace(marked, r"\p{P}", ""), r"\p{S}", ""))


def _template(plain: Column) -> Column:
    """The same words with placeholders for what a question can exchange; open words stay marked."""
    def numbers(out: Column) -> Column:
        typed = F.regexp_replace(out, r"(?<!\S)[0-9]+(?!\S)", _NUMBER)
        typed = F.regexp_replace(typed, rf"(?<=\x02[ ])(?:{'|'.join(UNITS)})(?!\S)", _UNIT)
        return F.when(out.rlike("[0-9]"), typed).otherwise(out)

    return let(F.regexp_replace(plain, r"\x01\S+", _NAME), numbers)


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def _values(plain: Column) -> Column:
    """The words without marks."""
    return _split(F.translate(plain, _NAME + _OPEN, ""))


def _codes(kinds: Column) -> Column:
    """A number for each template word; 0 for an open one."""
    return F.transform(kinds, lambda w: F.when(w.startswith(_OPEN), F.lit(0).cast("long")).otherwise(F.xxhash64(w)))


def _hashes(kinds: Column) -> Column:
    """Hashes of all windows of template words without open ones, by place."""
    def hashed(codes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(codes) - (WINDOW - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, WINDOW)))

    return let(_codes(kinds), lambda c: F.when(F.size(c) >= WINDOW, hashed(c)).otherwise(F.array().cast("array<long>")))


def _slot(one: Column, two: Column, slots: int) -> Column:
    """Where the table has the pair of neighbouring words."""
    return one.bitwiseXOR(F.shiftleft(two, 1)).bitwiseAND(F.lit(slots - 1)).cast("int")


def neighbours(kinds: DataFrame) -> bytes:
    """A table of the pairs of neighbouring words in (kinds): 1 in the slot of each.

    It has ``MOST_SLOTS`` bytes at most. Pairs that share a slot with one of them only cost time.
    """
    codes = kinds.select(_codes(F.col("kinds")).alias("c"))
    pairs = durable(codes.where("size(c) > 1").select(F.explode(F.arrays_zip(
        F.expr("slice(c, 1, size(c) - 1)").alias("one"), F.expr("slice(c, 2, size(c) - 1)").alias("two"))).alias("p")).select("p.*").distinct())
    slots = min(max(LEAST_SLOTS, 1 << (8 * pairs.count()).bit_length()), MOST_SLOTS)
    table = bytearray(slots)
    for row in pairs.select(_slot(F.col("one"), F.col("two"), slots).alias("slot")).distinct().toLocalIterator():
        table[row.slot] = 1
    return bytes(table)


def _item_kinds(text: Column) -> Column:
    """Template words of an item: an open word is a name if the item has it as a name within a sentence too."""
    def settled(plain: Column) -> Column:
        names = F.filter(_split(plain), lambda w: w.startswith(_NAME))
        return F.transform(_split(_template(plain)), lambda w: F.when(
            w.startswith(_OPEN) & F.array_contains(names, F.translate(w, _OPEN, _NAME)), _NAME).otherwise(F.translate(w, _OPEN, "")))

    return let(_plain(text, lines=True), settled)


def _windows(text: Column, table: bytes) -> Column:
    """(at, window) for the template windows of a document that can match, with each of its open words read as a plain word and as a name."""
    def starts(codes: Column, known: Column) -> Column:
        def pair(i: Column) -> Column:
            one, two = F.get(codes, i), F.get(codes, i + 1)
            return (F.substring(known, _slot(one, two, len(table)) + 1, F.lit(1)) == F.lit(bytearray(b"\x01"))) | (one == 0) | (two == 0)

        def fits(i: Column) -> Column:
            out = pair(i)
            for k in range(1, WINDOW - 1):
                out &= pair(i + k)
            return out

        return F.when(F.size(codes) >= WINDOW, F.filter(F.sequence(F.lit(0), F.size(codes) - WINDOW), fits)).otherwise(F.array().cast("array<int>"))

    def readings(own: Column) -> Column:
        """The codes of a window's words, once for each way to read its open ones."""
        def add(ways: Column, word: Column) -> Column:
            def then(code: Column) -> Column:
                return F.transform(ways, lambda w: F.concat(w, F.array(code)))

            plain = then(F.xxhash64(F.translate(word, _OPEN, "")))
            return F.when(word.startswith(_OPEN), F.concat(plain, then(F.xxhash64(F.lit(_NAME))))).otherwise(plain)

        return F.aggregate(own, F.array(F.array().cast("array<long>")), add)

    def hashed(kinds: Column) -> Column:
        return F.flatten(F.transform(let(_codes(kinds), lambda codes: let(F.lit(bytearray(table)), lambda known: starts(codes, known))), lambda i: F.transform(
            readings(F.slice(kinds, i + 1, WINDOW)), lambda w: F.struct(i.alias("at"), F.xxhash64(w).alias("window")))))

    return let(_split(_template(_plain(text, lines=False))), hashed)


def _by_occurrence(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, kinds, item_values, values): the item's windows as each of its occurrences in the document has them.

    An occurrence is known by its ``start``, a shift between places in the item and in the document at which many windows
    agree. Words put in or left out change the shift, so each window of the item is taken where its shift is nearest to
    the start. An occurrence that holds enough of the item breaks into few parts, so its largest part has a least size.
    """
    one = ["doc_id", "item_id"]
    breaks = (1 - LEAST_HELD) * F.col("places") / (WINDOW - 1)  # each costs all windows across it
    sizes = pairs.groupBy(*one, "shift").agg(F.countDistinct("item_at").alias("n")).join(narrow(places), "item_id")
    largest = F.max("n").over(Window.partitionBy(*one))
    starts = sizes.select(*one, "shift", (F.col("n") >= F.least(largest, LEAST_HELD * F.col("places") / (1 + breaks))).alias("enough")).where("enough")
    match = F.struct("shift", "kinds", "item_values", "values")
    given = pairs.select(*one, "item_at", "shift", match.alias("match"))
    asked = pairs.select(*one, "item_at").distinct().join(starts.drop("enough"), one)
    own = Window.partitionBy(*one, "item_at")
    near = given.unionByName(asked, allowMissingColumns=True).select(
        *one, F.col("shift").alias("start"), "match",
        F.last("match", ignorenulls=True).over(own.orderBy("shift")).alias("below"),
        F.last("match", ignorenulls=True).over(own.orderBy(F.desc("shift"))).alias("above")).where("match is null")
    nearest = F.when(F.col("above").isNull() | (F.col("start") - F.col("below.shift") <= F.col("above.shift") - F.col("start")), F.col("below"))
    return near.select(*one, "start", nearest.otherwise(F.col("above")).alias("m")).select(*one, "start", "m.kinds", "m.item_values", "m.values")


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, held, consistent) for each document and benchmark item found in it.

    ``held`` is the share of the item's distinct template windows that the document has, 0.75 at
    least. Items of under five words are too short to tell and match nothing; null texts are empty.
    Of different items with one id the best match counts. Rows that repeat a ``doc_id`` count as one document.
    """
    names = durable(items.select("item_id", F.coalesce("text", F.lit("")).alias("item_text")).distinct().withColumn("item", F.xxhash64("item_id", "item_text")))
    items = names.select(F.col("item").alias("item_id"), "item_text")  # rows that share an id are items of their own
    table = neighbours(items.select(_item_kinds(F.col("item_text")).alias("kinds")))
    wanted = durable(items.select("item_id", F.posexplode(_hashes(_item_kinds(F.col("item_text")))).alias("item_at", "window")))
    totals = wanted.groupBy("item_id").agg(F.countDistinct("window").alias("windows"))
    keys = wanted.select("window").distinct()
    found = docs.select("doc_id", F.explode(_windows(F.col("text"), table)["window"]).alias("window")).join(keys, "window", "left_semi")
    held = durable(found).join(wanted.select("item_id", "window").distinct(), "window").groupBy("doc_id", "item_id").agg(
        F.countDistinct("window").alias("n"))
    held = durable(held.join(totals, "item_id").where(F.col("n") >= LEAST_HELD * F.col("windows")).select(
        "doc_id", "item_id", (F.col("n") / F.col("windows")).alias("held")))

    # Values in the slots of both texts, side by side, for the few pairs that are left.
    def words_at(values: Column, at: Column) -> Column:
        return F.slice(values, at + 1, WINDOW)

    def ours_at(values: Column) -> Column:
        return F.transform(_windows(F.col("text"), table), lambda w: F.struct(w["at"].alias("doc_at"), w["window"].alias("window"), words_at(values, w["at"]).alias("values")))

    def theirs_at(t: Column) -> Column:
        return F.transform(_hashes(t["kinds"]), lambda w, i: F.struct(
            i.alias("item_at"), w.alias("window"), words_at(t["values"], i).alias("item_values"), words_at(t["kinds"], i).alias("kinds")))

    texts = docs.join(narrow(held.select("doc_id").distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    ours = texts.select("doc_id", F.explode(let(_values(_plain(F.col("text"), lines=False)), ours_at)).alias("d")).select(
        "doc_id", "d.*").join(keys, "window", "left_semi")
    whole = F.struct(_values(_plain(F.col("item_text"), lines=True)).alias("values"), _item_kinds(F.col("item_text")).alias("kinds"))
    theirs = items.select("item_id", F.explode(let(whole, theirs_at)).alias("i")).select("item_id", "i.*")
    pairs = held.select("doc_id", "item_id").join(ours, "doc_id").join(theirs, ["item_id", "window"])
    places = wanted.groupBy("item_id").agg(F.count("*").alias("places"))
    matches = _by_occurrence(durable(pairs.withColumn("shift", F.col("doc_at") - F.col("item_at"))), places)
    slot = F.explode(F.filter(F.arrays_zip("kinds", "item_values", "values"), lambda s: s["kinds"].isin(_NAME, _NUMBER, _UNIT)))
    one = ["doc_id", "item_id", "start"]
    values = matches.select(*one, slot.alias("s")).groupBy(*one, "s.kinds", "s.item_values", "s.values").agg(F.count("*").alias("n"))
    best = values.groupBy(*one, "kinds", "item_values").agg(F.max("n").alias("most"), F.sum("n").alias("all"))
    consistent = best.groupBy(*one).agg((F.sum("most") / F.sum("all")).alias("consistent")).groupBy(
        "doc_id", "item_id").agg(F.max("consistent").alias("consistent"))
    found = held.join(consistent, ["doc_id", "item_id"], "left").withColumn(
        "consistent", F.coalesce("consistent", F.lit(1.0))).where(F.col("consistent") >= LEAST_CONSISTENT)
    found = found.withColumnRenamed("item_id", "item").join(narrow(names.select("item", "item_id")), "item")
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("held", "consistent")).alias("best"))
    return best.select("doc_id", "item_id", "best.held", "best.consistent")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, items) for each document that holds items of the benchmark."""
    found = contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"), F.max("held").alias("held"))
