"""Find benchmark questions in documents, also when names, numbers or units were changed.

Texts are reduced to templates: every number, name and unit becomes a typed
placeholder.  Windows of template words are joined by hash to the windows of the
benchmark's items.  Where enough of an item's windows meet, the names and units in
them are compared: one in the item must always stand for one in the document.
Items that are too short for a template, or mostly placeholders, are found by their exact words.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.quality import let

WINDOW = 8
# Least share of an item's windows that a document must hold.
MIN_SHARE = 0.5
# Benchmark windows up to which their table is sent to every executor: some 200 MB.
MAX_BROADCAST_WINDOWS = 5_000_000
# Ids of documents up to which the same is done with them.
MAX_BROADCAST_IDS = 5_000_000

NUMBER, UNIT, NAME = "0", "1", "2"
STOP = "."
# Words that count as a unit right after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l ms s min h hr percent degrees "
    "meters metres kilometers kilometres miles feet inches grams kilograms pounds ounces liters litres gallons "
    "seconds minutes hours days weeks months years dollars euros cents"
).split()

_NUMBER = r"\p{N}+(?:[.,]\p{N}+)*"
_WORDS = rf"\p{{L}}+|{_NUMBER}"


def raw_words(text: Column) -> Column:
    """Words and numbers of a text in order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORDS), 0)


def template_words(text: Column) -> Column:
    """``raw_words`` in lower case, with placeholders for numbers, units and capitalised words."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), _NUMBER, f" {NUMBER} ")
    plain = F.regexp_replace(plain, rf"(?<= {NUMBER} )([^\p{{L}}\p{{N}}]*)(?:{'|'.join(UNITS)})(?!\p{{L}})", f"$1 {UNIT} ")
    plain = F.regexp_replace(plain, r"(?<!\p{L})\p{Lu}\p{L}*", f" {NAME} ")
    return F.filter(F.split(plain, rf"[^\p{{L}}{NUMBER}{UNIT}{NAME}]+"), lambda w: w != "")


def template_windows(text: Column, window: int) -> Column:
    """Hashes of all windows of template words; windows of which under half are plain words are NULL."""

    def hashes(words: Column) -> Column:
        def one(i: Column) -> Column:
            part = F.slice(words, i, window)
            return let(part, lambda p: F.when(
                F.size(F.filter(p, lambda w: w.isin(NUMBER, UNIT, NAME))) * 2 <= window, F.xxhash64(p)
            ))

        return F.when(F.size(words) >= window, F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), one))

    return let(template_words(text), hashes)


def bounded_words(text: Column) -> Column:
    """``raw_words`` in lower case with a stop before, between and after sentences and lines."""
    tokens = F.regexp_extract_all(F.concat(F.lit("."), F.coalesce(text, F.lit("")), F.lit(".")), F.lit(rf"{_WORDS}|[.!?…。！？:;\n]"), 0)
    stops = F.transform(tokens, lambda t: F.when(t.rlike(r"[\p{L}\p{N}]"), F.lower(t)).otherwise(STOP))
    return let(stops, lambda ts: F.filter(ts, lambda t, i: (t != STOP) | (i == 0) | (F.get(ts, i - 1) != STOP)))


def word_windows(words: Column, n: int) -> Column:
    """Hashes of all windows of ``n`` words; none if there are fewer."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.xxhash64(F.slice(words, i, n)))
    return F.when(F.size(words) >= n, windows).otherwise(F.array().cast("array<bigint>"))


def exact_matches(docs: DataFrame, benchmark: DataFrame, window: int, min_share: float) -> DataFrame | None:
    """``contaminated`` for the items that have no template window; None if there are none.

    Long ones are found by their windows.  Shorter ones count only as whole
    sentences or lines, since their words alone may occur anywhere.
    """
    text = F.col("text")
    has_template = F.exists(template_windows(text, window), lambda h: h.isNotNull())
    words = F.size(raw_words(text))
    length = F.when(words >= window, window).otherwise(-F.size(bounded_words(text)))  # negative: of bounded words
    plain = benchmark.where(F.col("item_id").isNotNull() & ~F.coalesce(has_template, F.lit(False)) & (words > 0)).select("item_id", "text", length.alias("length"))
    lengths = sorted(r["length"] for r in plain.select("length").distinct().collect())
    if not lengths:
        return None

    def hashes(n: int) -> Column:
        words = bounded_words(text) if n < 0 else F.transform(raw_words(text), lambda w: F.lower(w))
        return let(words, lambda ws: word_windows(ws, abs(n)))

    items = plain.select("item_id", F.explode(F.coalesce(*[F.when(F.col("length") == n, hashes(n)) for n in lengths])).alias("hash")).distinct()
    sizes = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_windows"))
    if items.count() <= MAX_BROADCAST_WINDOWS:
        items = F.broadcast(items)
    windows = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(F.array_distinct(F.flatten(F.array(*[hashes(n) for n in lengths])))).alias("hash"))
    met = windows.join(items, "hash").groupBy("doc_id", "item_id").agg(F.countDistinct("hash").alias("windows")).join(sizes, "item_id")
    return met.select("doc_id", "item_id", "windows", (F.col("windows") / F.col("item_windows")).alias("share")).where(F.col("share") >= min_share)


def keeps_names(meets: Column, best: Column, texts: Column, window: int) -> Column:
    """Whether one name or unit of an item always stands for one of the document within windows that met.

    ``meets`` has (item_at, shift) of these windows.  A window met at several
    places counts at the one nearest to the shift ``best``.  Numbers are free:
    two equal ones in an item need not be equal once they are changed.
    """
    near = F.sort_array(F.transform(meets, lambda m: F.struct(m["item_at"], F.abs(m["shift"] - best).alias("off"), m["shift"])))
    chosen = let(near, lambda ms: F.filter(ms, lambda m, k: (k == 0) | (m["item_at"] != F.get(ms, k - 1)["item_at"])))
    slots = F.flatten(F.transform(chosen, lambda m: F.transform(F.sequence(m["item_at"], m["item_at"] + window - 1), lambda i: F.struct(
        F.get(texts["kinds"], i).alias("kind"), F.get(texts["asked"], i).alias("asked"), F.get(texts["told"], i + m["shift"]).alias("told")
    ))))
    pairs = F.array_distinct(F.filter(slots, lambda s: s["kind"].isin(UNIT, NAME)))
    return let(pairs, lambda ss: F.size(F.array_distinct(F.transform(ss, lambda s: F.struct(s["kind"], s["asked"])))) == F.size(ss))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, item_id, windows, share) for each benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``share`` is
    that of the item's windows found in the document.  An item of fewer than
    ``window`` words is one window and must be a whole sentence or line of the document.  NULL or
    empty texts match nothing, nor do rows without an id.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", F.posexplode_outer(template_windows(F.col("text"), window)).alias("item_at", "hash"))
    items = items.where("hash IS NOT NULL").groupBy("item_id", "hash").agg(F.min("item_at").alias("item_at"))
    sizes = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_windows"), F.max("item_at").alias("last_at"))
    if items.count() <= MAX_BROADCAST_WINDOWS:
        items = F.broadcast(items)
    windows = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(template_windows(F.col("text"), window)).alias("at", "hash"))
    met = windows.join(items, "hash").groupBy("doc_id", "item_id").agg(
        F.collect_set(F.struct("item_at", (F.col("at") - F.col("item_at")).alias("shift"))).alias("meets")
    )
    # Words put in or left out shift what follows, so all shifts count together, but each item window only once.
    pairs = met.join(sizes, "item_id").withColumn("windows", F.size(F.array_distinct("meets.item_at")).cast("long"))
    pairs = pairs.withColumn("share", F.col("windows") / F.col("item_windows")).where(F.col("share") >= min_share)

    # A document may hold an item more than once, or a stray phrase of it besides.  So names
    # are compared within each stretch of shifts, which overlap, and over the whole document.
    span = F.col("last_at") + window
    stretch = F.floor(F.col("meet.shift") / span)
    copies = pairs.select("doc_id", "item_id", "windows", "share", "item_windows", "last_at", F.explode("meets").alias("meet")).select(
        "*", F.explode(F.array(stretch, stretch + 1, F.lit(None).cast("long"))).alias("stretch")
    ).groupBy("doc_id", "item_id", "windows", "share", "item_windows", "stretch").agg(
        F.collect_list("meet").alias("meets"), F.mode("meet.shift", True).alias("best")
    ).where(F.size(F.array_distinct("meets.item_at")) >= min_share * F.col("item_windows"))
    copies = copies.groupBy("doc_id", "item_id", "windows", "share").agg(F.collect_list(F.struct("meets", "best")).alias("copies")).checkpoint()

    # Only the documents that remain are read word by word again, and only their texts are shuffled.
    texts, held = docs.select("doc_id", "text"), copies.select("doc_id").distinct()
    if held.count() <= MAX_BROADCAST_IDS:
        texts = texts.join(F.broadcast(held), "doc_id", "left_semi")
    placed = texts.join(copies, "doc_id").join(
        benchmark.select("item_id", F.col("text").alias("item_text")), "item_id"
    )
    texts = F.struct(
        raw_words(F.col("item_text")).alias("asked"), template_words(F.col("item_text")).alias("kinds"), raw_words(F.col("text")).alias("told")
    )
    kept = let(texts, lambda t: F.exists("copies", lambda c: keeps_names(c["meets"], c["best"], t, window)))
    found = placed.where(kept).select("doc_id", "item_id", "windows", "share").distinct()
    exact = exact_matches(docs, benchmark, window, min_share)
    return found if exact is None else found.unionByName(exact)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
