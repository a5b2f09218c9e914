"""Find personal data in texts: known forms first, then identifiers learned from their contexts.

Addresses, IPs, card and phone numbers have fixed forms. They are the seeds of a search for
identifiers of other forms: the words to the left and right of seeds are patterns, and a pattern
is trusted as far as what stands in it is known to be personal. Spark scores patterns by their
instances and instances by their patterns in turn; unseen tokens that end with a high score are
personal data too.

Everything is built from DataFrame functions. Texts are scanned once; after that only the found
spans and their neighbouring words move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacebook.llm.tables import kept, small_or_shuffled

#: The kinds with a fixed form, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Tokens found by their contexts.
LEARNED_KIND = "id"

_LOCAL = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    # A match begins where its run of characters does, or where the last match ended.
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: A token with a digit, from white space to white space.
_TOKEN = r"(?<!\S)(?=[^\s0-9]*+[0-9])\S++"


#: Matches are taken in blocks of so many, as growing one long array would copy it for each of them.
_BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once; functions of elements would compute it for each."""
    return F.transform(F.array(value), use)[0]


def _before(blocks: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """``start`` and what adding the blocks in turn makes of it."""
    return F.aggregate(blocks, F.array(start), lambda made, block: F.concat(made, F.array(add(F.element_at(made, -1), block))))


def _spans(text: Column, pattern: str, made: Callable[[Column, Column, Column, Column], Column], empty: Column) -> Column:
    """An array of ``made(match, start, text before, text after)`` for each match of ``pattern``.

    Splitting at the matches gives what lies between them, and so where each begins.
    """
    def found(parts: Column) -> Column:
        last = F.size(parts["matches"]) - 1
        firsts = F.sequence(F.lit(0), last, F.lit(_BLOCK))

        def over(first: Column) -> Column:
            return F.sequence(first, F.least(first + (_BLOCK - 1), last))

        def length(i: Column) -> Column:
            return F.length(parts["between"][i]) + F.length(parts["matches"][i])

        def block(first: Column, at: Column) -> Column:
            def add(state: Column, i: Column) -> Column:
                match, before = parts["matches"][i], parts["between"][i]
                new = made(match, state["at"] + F.length(before), before, F.get(parts["between"], i + 1))
                return F.struct((state["at"] + length(i)).alias("at"), F.concat(state["found"], F.array(new)).alias("found"))

            return F.aggregate(over(first), F.struct(at.alias("at"), empty.alias("found")), add, lambda s: s["found"])

        lengths = F.transform(firsts, lambda first: F.aggregate(over(first), F.lit(0), lambda total, i: total + length(i)))
        starts = _before(lengths, F.lit(0), lambda at, more: at + more)
        return _let(starts, lambda at: F.flatten(F.transform(firsts, lambda first, k: block(first, at[k]))))

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("between"))
    return _let(parts, lambda p: F.when(F.size(p["matches"]) > 0, found(p)).otherwise(empty))


def _luhn(digits: Column) -> Column:
    values = F.transform(
        F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, F.translate(c, "0123456789", "0246813579")).otherwise(c),
    )
    return F.aggregate(F.filter(values, lambda c: c != ""), F.lit(0), lambda s, c: s + c.cast("int")) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


_SPAN = "struct<start:int,kind:int,end:int>"
_CANDIDATE = "struct<start:int,end:int,left:string,right:string>"


def _known(text: Column) -> Column:
    """Spans of the fixed forms by start, then kind."""
    none, found = F.array().cast(f"array<{_SPAN}>"), []
    hint = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    for number, kind in enumerate(KINDS):
        def made(match: Column, start: Column, before: Column, after: Column, number=number, kind=kind) -> Column:
            span = F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + F.length(match)).alias("end"))
            return F.when(_valid(kind, match), span)

        spans = F.filter(_spans(text, _PATTERNS[kind], made, none), lambda s: s.isNotNull())
        found.append(F.when(text.contains(hint[kind]) & text.rlike(_PATTERNS[kind]), spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def _candidates(text: Column, least: int) -> Column:
    """Tokens with digits of ``least`` characters or more, with the words beside them."""
    def shape(word: Column) -> Column:
        return F.regexp_replace(F.lower(word), "[0-9]", "0")

    def made(match: Column, start: Column, before: Column, after: Column) -> Column:
        core = F.regexp_extract(match, r"^[^\p{L}\p{N}]*+(.*?)[^\p{L}\p{N}]*$", 1)
        begin = start + F.length(F.regexp_extract(match, r"^[^\p{L}\p{N}]*+", 0))
        left = F.regexp_extract(F.substring(before, -60, 60), r"(\S{1,40})\s*$", 1)
        right = F.regexp_extract(F.substring(F.coalesce(after, F.lit("")), 1, 60), r"^\s*(\S{1,40})", 1)
        return F.when(F.length(core) >= least, F.struct(
            begin.alias("start"), (begin + F.length(core)).alias("end"), shape(left).alias("left"), shape(right).alias("right"),
        ))

    none = F.array().cast(f"array<{_CANDIDATE}>")
    spans = F.filter(_spans(text, _TOKEN, made, none), lambda s: s.isNotNull())
    return F.when(text.rlike("[0-9]"), spans).otherwise(none)


def _learned(rows: DataFrame, rounds: int, trusted: float) -> DataFrame:
    """(row, start, end) of the tokens that the contexts of known personal data point to."""
    word = F.lit(None).cast("string")
    as_tokens = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), word.alias("left"), word.alias("right")))
    found = rows.select("row", F.explode(F.concat("candidates", as_tokens)).alias("c")).select("row", "c.*")
    # A token is a seed if a known span that starts no later reaches into it, or a later one starts before it ends.
    known = F.col("left").isNull()
    rising, falling = (Window.partitionBy("row").orderBy(o).rangeBetween(Window.unboundedPreceding, 0) for o in (F.col("start"), F.desc("start")))
    reached = found.withColumn("until", F.max(F.when(known, F.col("end"))).over(rising)).withColumn("next", F.min(F.when(known, F.col("start"))).over(falling))
    seed = F.coalesce(F.col("until") > F.col("start"), F.lit(False)) | F.coalesce(F.col("next") < F.col("end"), F.lit(False))
    tokens = reached.where(~known).select("row", "start", "end", "left", "right", seed.alias("seed"))
    # A word that stands beside several tokens is one instance each time.
    sides = F.array(F.concat(F.lit("<"), "left"), F.concat(F.lit(">"), "right"))
    links = tokens.select("row", "start", "end", "seed", F.explode(sides).alias("pattern")).where("length(pattern) > 1")
    links = kept(links.withColumn("score", F.col("seed").cast("double")))
    for _ in range(rounds):
        # Two unknown instances beside what is seen keep rare patterns from being trusted.
        patterns = links.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 2)).alias("trust"))
        scored = links.drop("score").join(patterns, "pattern")
        tokens = scored.groupBy("row", "start", "end", "seed").agg(F.max("trust").alias("trust"))
        tokens = tokens.withColumn("score", F.when(F.col("seed"), 1.0).when(F.col("trust") >= trusted, F.col("trust")).otherwise(0.0))
        links = kept(links.drop("score").join(tokens.select("row", "start", "end", "score"), ["row", "start", "end"]))
    return links.where("NOT seed AND score > 0").select("row", "start", "end").distinct()


def personal_spans(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least_token: int = 8, rounds: int = 3, trusted: float = 0.7,
) -> DataFrame:
    """Rows (doc_id, known, learned), one per row: arrays of spans (start, kind, end).

    ``kind`` is a place in ``KINDS``, or their number for learned identifiers. Positions count
    code points; ends are exclusive. Spans come by start, then kind; kinds may overlap. A null
    text is empty. Repeated rows stay repeated. Other columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = kept(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
        _known(content).alias("known"), _candidates(content, least_token).alias("candidates"),
    ))
    span = F.struct(F.col("start"), F.lit(len(KINDS)).alias("kind"), F.col("end"))
    learned = _learned(rows.where(F.size("candidates") > 0), rounds, trusted).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("learned"))
    none = F.array().cast(f"array<{_SPAN}>")
    return rows.join(learned, "row", "left").select("doc_id", "known", F.coalesce("learned", none).alias("learned"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, LEARNED_KIND)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked_text(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans count as one."""
    names = F.array(*map(F.lit, (*KINDS, LEARNED_KIND)))

    def block(own: Column, begin: Column, end: Column) -> Column:
        """The text from ``begin`` to ``end`` with the spans of one block masked."""
        def add(state: Column, s: Column) -> Column:
            between = F.substring(state["text"], state["at"] - begin + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
            more = F.concat(state["done"], between, F.lit("<"), F.get(names, s["kind"]), F.lit(">"))
            return F.struct(
                state["text"].alias("text"), F.when(s["start"] >= state["at"], more).otherwise(state["done"]).alias("done"),
                F.greatest(state["at"], s["end"]).alias("at"),
            )

        start = F.struct(F.substring(text, begin + 1, end - begin).alias("text"), F.lit("").alias("done"), begin.alias("at"))
        return F.aggregate(own, start, add, lambda s: s["done"])

    blocks = F.transform(F.sequence(F.lit(1), F.size(spans), F.lit(_BLOCK)), lambda first: F.slice(spans, first, F.lit(_BLOCK)))

    def masked(blocks: Column) -> Column:
        ends = _before(blocks, F.lit(0), lambda at, own: F.greatest(at, F.array_max(F.transform(own, lambda s: s["end"]))))
        return _let(ends, lambda at: F.concat(
            F.array_join(F.transform(blocks, lambda own, k: block(own, at[k], at[k + 1])), ""),
            F.substring(text, F.element_at(at, -1) + 1, F.length(text)),
        ))

    return F.when(F.size(spans) > 0, _let(blocks, masked)).otherwise(text)


def without_personal_data(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked; ids must not repeat."""
    found = personal_spans(docs, doc_id=doc_id, text=text).select(
        F.col("doc_id").alias("id"), F.array_sort(F.concat("known", "learned")).alias("spans"),
    ).where(F.size("spans") > 0)
    # Whatever the columns of a document are called, they can't clash with ours.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = whole.join(small_or_shuffled(kept(found), 500_000, 1 + F.size("spans")), F.col("doc")[doc_id] == F.col("id"), "left")
    own = F.col("doc")[text]
    masked = F.when(F.col("spans").isNull(), own).otherwise(masked_text(own, F.col("spans")))
    return joined.select(*[(masked if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])
