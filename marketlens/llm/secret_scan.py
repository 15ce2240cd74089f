"""Secrets in texts: known key formats, and random-looking strings found by their entropy.

All of it is DataFrame expressions. Positions are code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

#: Kind, pattern, the group whose length counts, and the fewest characters of it.
FORMATS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
#: What must be there for a text to be searched closely for a kind; much cheaper than the search.
HINTS = {"assign": r"(?i)passw|secret|token|api_?key", "access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}"}

#: A whole run of key characters with a digit anywhere in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
#: Bits a character that the most random window of a string must reach, by character class.
#: All but about one in 200 random strings of a window's length reach those of one letter case.
HEX, BASE32, ONE_CASE, LETTERS_AND_DIGITS, WITH_SIGNS = 2.8, 3.25, 3.3, 3.7, 3.9
#: Harmless strings that look random: paths, dashed or underscored words, file digests of package managers, UUIDs, placeholders.
ALLOWED = (
    r"^(?:[A-Za-z]*+[/_-])*+[A-Za-z]*+[0-9]{0,4}$|^sha(?:1|256|384|512)-|^(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
    r"|(?i:example|placeholder|xxxx|0000|1234567)"
)
#: Words, numbers and signs between the parts of a path or a dashed name.
PLAIN_PARTS = r"(?<![A-Za-z0-9])(?:[A-Za-z]*+[0-9]{0,4}|[0-9]++)(?![A-Za-z0-9])|[+/_=-]++"


def spans_of(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """(start, kind, end, value) of the matches whose ``group`` has ``least`` characters.

    The text between the matches, from ``split``, and the matches themselves alternate,
    so their lengths add up to the positions.
    """
    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found(0).alias("value"), found(group).alias("counted"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        longer = F.when(F.length(piece["counted"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), longer.alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), no_spans().alias("spans")), step, lambda state: state["spans"])


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")


def window_entropy(value: Column, width: int = WINDOW) -> Column:
    """The largest Shannon entropy of any ``width`` neighbouring characters, in bits a character.

    Counts of the window's characters, and the sum of ``n log n`` over them, are updated
    with the character that enters and the one that leaves as the window moves.
    """
    term = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(F.lit(0.0))

    def step(state: Column, i: Column) -> Column:
        enters = F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
        leaves = F.when(i > width, F.instr(F.lit(ALPHABET), F.substring(value, i - width, F.lit(1)))).otherwise(F.lit(0))
        more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        change = F.when(enters == leaves, F.lit(0.0)).otherwise(
            term(more + 1) - term(more) + F.when(leaves > 0, term(less - 1) - term(less)).otherwise(F.lit(0.0))
        )
        total = state["total"] + change
        counts = F.transform(state["counts"], lambda n, c: n + (c == enters).cast("int") - ((c == leaves) & (leaves > 0)).cast("int"))
        best = F.when(i >= width, F.greatest(state["best"], F.log2(F.lit(float(width))) - total / width)).otherwise(state["best"])
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step, lambda state: state["best"])


def entropy_spans(text: Column) -> Column:
    """Key-like strings that are random enough and not on the allow list.

    Strings without a digit count as words. In those of one letter case, which paths and
    dashed names mostly are, only the parts that are neither words nor numbers are measured.
    """

    def random(span: Column) -> Column:
        value, rest = span["value"], span["rest"]
        one_case = F.when(rest.rlike("^(?:[0-9A-F]+|[0-9a-f]+)$"), HEX).when(rest.rlike("^[A-Z2-7]+$"), BASE32).otherwise(ONE_CASE)
        both_cases = F.when(value.rlike("[+/_=-]"), WITH_SIGNS).otherwise(LETTERS_AND_DIGITS)
        return F.when(value.rlike("[A-Z]") & value.rlike("[a-z]"), window_entropy(value) >= both_cases).otherwise(
            F.when(F.length(rest) >= WINDOW, window_entropy(rest) >= one_case).otherwise(False)
        )

    unusual = F.filter(spans_of(text, "entropy", CANDIDATE), lambda span: ~span["value"].rlike(ALLOWED))
    # a field of its own, as the window's steps would each work it out again
    parted = F.transform(unusual, lambda span: span.withField("rest", F.regexp_replace(span["value"], PLAIN_PARTS, "")))
    return F.transform(F.filter(parted, random), lambda span: span.dropFields("rest"))


def scan_texts(docs: DataFrame) -> DataFrame:
    """The secrets in every row of ``docs`` (doc_id, text).

    ``spans`` lists all finds as ``kind:start:end``, by start: the known formats (counted
    in n_assign, n_access and n_hex, and digested in ``base_sha256``) and strings of high
    entropy that touch none of them. A null text counts as empty and has no finds.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id",
        *[F.when(text.rlike(HINTS[form[0]]), spans_of(text, *form)).otherwise(no_spans()).alias(form[0]) for form in FORMATS],
        F.when(text.rlike(CANDIDATE), entropy_spans(text)).otherwise(no_spans()).alias("entropy"),
    )
    kinds = [form[0] for form in FORMATS]
    rank = lambda s: F.array_position(F.array(*map(F.lit, [*kinds, "entropy"])), s["kind"])
    listed = lambda spans: F.concat_ws(",", F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["kind"].alias("kind"), s["end"].alias("end")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
    ))
    base = found.withColumn("base", F.concat(*kinds))
    fresh = F.filter("entropy", lambda e: ~F.exists("base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"])))
    return base.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat(F.col("base"), fresh)).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secret scan over every row of the ``documents`` table."""
    return scan_texts(read_table(spark, folder, "documents"))
