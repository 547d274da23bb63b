"""Secrets in whole texts: known forms, and strings that pass as random.

Assignments, access keys and long hexadecimal runs are found by their form.  Beyond those,
every long run of encoding characters that mixes letters and digits takes a battery of
randomness tests over the alphabet of its encoding: chi-squared uniformity of its characters
and of their kinds (upper case, lower case, digits), runs above and below the middle of the
alphabet, and correlation of neighbours.  Texts are
full of long strings that are no secrets, so a string is dismissed as ordinary if its combined
p-value is rejected by the Benjamini-Hochberg rule among all strings of about its length: of
the strings dismissed, at most ``FALSE_DISMISSALS`` are expected to be random after all, and
short strings, whose tests are weak, don't blur the decision on long ones.

Everything is column expressions; only one limit per length class reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NAME = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
#: Runs of at least 20 characters of the usual encodings.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
FALSE_DISMISSALS = 0.05
#: p-values are counted in bins of this many per power of ten, down to 10 ** -DECADES.
BINS, DECADES = 20, 15
SPANS = "array<struct<start:int,place:int,end:int>>"
MASK = "[SECRET]"

#: Alphabets by which a string is judged, in the order in which they are tried.
ALPHABETS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z0-9]+=*$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def located(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, found>>`` of all matches of ``pattern`` from left to right, in code points.

    A match starts where the gaps and matches before it end.
    """

    def placed(found: Column) -> Column:
        pairs = F.arrays_zip(F.transform(found, lambda m: F.char_length(m)).alias("m"), F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g)).alias("g"))
        none = F.array().cast("array<struct<start:int,end:int>>")
        walked = F.aggregate(
            F.slice(pairs, 1, F.size(found)),
            F.struct(F.lit(0).alias("at"), none.alias("spans")),
            lambda s, p: F.struct(
                (s["at"] + p["g"] + p["m"]).alias("at"),
                F.concat(s["spans"], F.array(F.struct((s["at"] + p["g"]).alias("start"), (s["at"] + p["g"] + p["m"]).alias("end")))).alias("spans"),
            ),
            lambda s: s["spans"],
        )
        return F.zip_with(walked, found, lambda s, m: F.struct(s["start"].alias("start"), s["end"].alias("end"), m.alias("found")))

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>")),
    )


def _two_sided(z: Column) -> Column:
    """Probability that a standard normal value lies beyond ``z`` on either side (error under 1.5e-7)."""
    terms = F.array(*[F.lit(a) for a in (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592)])

    def tail(x: Column) -> Column:
        series = bind(1 / (1 + 0.3275911 * x), lambda t: F.aggregate(terms, F.lit(0.0), lambda s, a: (s + a) * t, lambda s: s))
        return F.greatest(series * F.exp(-x * x), F.lit(1e-15))

    return bind(F.abs(z) / 2**0.5, tail)


def randomness(string: Column) -> Column:
    """Combined p-value (Fisher) of the test battery on ``string``: small if it isn't random.

    Padding (``=``) is left out, and the URL-safe signs count as those they stand for.
    """
    plain = F.translate(string, "-_=", "+/")
    alphabet = F.lit(ALPHABETS[-1][1])
    for form, letters in reversed(ALPHABETS[:-1]):
        alphabet = F.when(plain.rlike(form), F.lit(letters)).otherwise(alphabet)

    def counted(values: Column, size: Column) -> Column:
        """What the tests need of a string: its length, squared letter counts, letters in the upper
        half of the alphabet, changes between the halves and products of neighbours."""
        middle = (size - 1) / 2
        neighbours = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

        def high(v: Column) -> Column:
            return (v >= size / 2).cast("double")

        def total(items: Column, value: Callable[[Column], Column]) -> Column:
            return F.aggregate(items, F.lit(0.0), lambda s, v: s + value(v))

        def below(limit: Column) -> Column:
            return F.size(F.filter(values, lambda v: v < limit)).cast("double")

        return F.struct(
            F.size(values).cast("double").alias("n"),
            size.alias("size"),
            total(F.array_distinct(values), lambda v: F.pow(F.size(F.filter(values, lambda x: x == v)).cast("double"), F.lit(2.0))).alias("squares"),
            below(F.when(size == 64, 26).otherwise(10)).alias("first_kind"),
            below(F.when(size == 64, 52).otherwise(size)).alias("two_kinds"),
            total(values, high).alias("high"),
            total(neighbours, lambda p: F.abs(high(p["a"]) - high(p["b"]))).alias("turns"),
            total(neighbours, lambda p: (p["a"] - middle) * (p["b"] - middle)).alias("products"),
        )

    def scores(c: Column) -> Column:
        """The four test statistics, each about standard normal if the string is random."""
        n, size, high = c["n"], c["size"], c["high"]
        uniform = (c["squares"] * size / n - n - size + 1) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        runs = bind(2 * high * (n - high), lambda m: F.when(m > n, (c["turns"] - m / n) / F.sqrt(m * (m - n) / (n * n * (n - 1)))).otherwise(8.0))
        serial = c["products"] * 12 / (size * size - 1) / F.sqrt(n - 1)
        return F.array(F.greatest(uniform, F.lit(0.0)), runs, serial, kinds(c))  # letters spread too evenly are no sign of text

    def kinds(c: Column) -> Column:
        """The chi-squared test of the kinds of characters, which tells even for short strings, as a normal score.

        Kinds are upper case, lower case and the rest, or else digits and letters.
        """
        n, first, second = c["n"], c["first_kind"], c["two_kinds"] - c["first_kind"]

        def distance(held: Column, share: float) -> Column:
            return F.pow(held - n * share, F.lit(2.0)) / (n * share)

        three = distance(first, 26 / 64) + distance(second, 26 / 64) + distance(n - first - second, 12 / 64)
        two = (first - n * 10 / c["size"]) / F.sqrt(n * 10 / c["size"] * (1 - 10 / c["size"]))
        # With two degrees of freedom, the cube root of a chi-squared value is close to normal.
        return F.when(c["size"] == 64, F.greatest((F.cbrt(three / 2) - 8 / 9) * 3.0, F.lit(0.0))).otherwise(two)

    values = bind(
        alphabet,
        lambda a: bind(F.filter(F.transform(F.split(plain, ""), lambda c: (F.instr(a, c) - 1).cast("double")), lambda v: v >= 0), lambda v: counted(v, F.char_length(a).cast("double"))),
    )
    logs = F.aggregate(bind(values, scores), F.lit(0.0), lambda s, z: s - F.log(_two_sided(z)))
    return bind(logs, lambda half: F.exp(-half) * (1 + half + half * half / 2 + half * half * half / 6))


def _length_class(string: Column) -> Column:
    """Strings of 20 to 31, 32 to 63, 64 to 127 ... characters; from 2**12 on they are one class."""
    return F.least(F.floor(F.log2(F.char_length(string).cast("double"))), F.lit(12)).cast("int")


def _mixed(string: Column) -> Column:
    return string.rlike("[0-9]") & string.rlike("[A-Za-z]")


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"), m["end"].alias("end"))).cast(SPANS)


def _assigned(text: Column) -> Column:
    signed = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    found = _spans("assign", F.filter(located(text, ASSIGN), lambda m: F.char_length(F.regexp_extract(m["found"], ASSIGN, 1)) >= 6))
    return F.when(signed, found).otherwise(F.array().cast(SPANS))


def _rest(runs: Column, known: Column) -> Column:
    """What ``known`` secrets leave of ``runs``: ``array<struct<start, end, follows, found>>``.

    ``follows`` tells whether a secret of the same run comes before the part.  A run without
    known secrets is one part.
    """

    def of_run(m: Column) -> Column:
        def step(s: Column, span: Column) -> Column:
            part = F.array(F.struct(s["at"].alias("start"), span["start"].alias("end")))
            return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.when(span["start"] > s["at"], F.concat(s["parts"], part)).otherwise(s["parts"]).alias("parts"))

        inside = F.filter(known, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        end = F.array(F.struct(m["end"].alias("start"), F.lit(0).alias("place"), m["end"].alias("end"))).cast(SPANS)
        start = F.struct(m["start"].alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("parts"))
        parts = F.aggregate(F.concat(F.sort_array(inside), end), start, step, lambda s: s["parts"])

        def described(p: Column) -> Column:
            found = F.substring(m["found"], p["start"] - m["start"] + 1, p["end"] - p["start"])
            return F.struct(p["start"].alias("start"), p["end"].alias("end"), (p["start"] > m["start"]).alias("follows"), found.alias("found"))

        return F.transform(parts, described)

    return F.flatten(F.transform(runs, of_run))


def _in_runs(text: Column, body: Callable[[Column, Column], Column], otherwise: Column) -> Column:
    """``body`` of the known secrets of ``text`` and what they leave of its runs, or ``otherwise`` if no run can hold a secret.

    Access keys, hexadecimal runs and random strings all lie within runs of encoding
    characters, so that most texts need no further search.
    """
    worth = F.exists(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda m: _mixed(m) | m.rlike(ACCESS) | m.rlike(HEX) | m.rlike(NAME))
    known = F.concat(_assigned(text), _spans("access", located(text, ACCESS)), _spans("hex", located(text, HEX)))
    return F.when(worth, bind(known, lambda k: bind(_rest(located(text, CANDIDATE), k), lambda rest: body(k, rest)))).otherwise(otherwise)


def _tested(part: Column) -> Column:
    """Whether a part of a run takes the randomness tests."""
    return part["found"].rlike(CANDIDATE) & _mixed(part["found"])


def dismissal_limits(docs: DataFrame) -> dict[int, float]:
    """For each length class, the largest p-value at which a string of all ``docs`` is dismissed as ordinary."""
    tested = _in_runs(F.coalesce("text", F.lit("")), lambda _, rest: F.transform(F.filter(rest, _tested), lambda p: p["found"]), F.array().cast("array<string>"))
    strings = docs.select(F.explode(tested).alias("found"))
    # A bin stands for its largest p-value, which keeps the rule on the safe side.
    bin_ = F.floor(F.log10(F.greatest(randomness(F.col("found")), F.lit(10.0**-DECADES))) * BINS) + 1
    counts = strings.select(_length_class(F.col("found")).alias("class"), bin_.alias("bin")).groupBy("class", "bin").count()
    by_class = Window.partitionBy("class")
    below = F.sum("count").over(by_class.orderBy("bin"))
    limit = F.pow(F.lit(10.0), F.col("bin") / BINS)
    rejected = counts.select("class", limit.alias("p"), (limit <= FALSE_DISMISSALS * below / F.sum("count").over(by_class)).alias("dismissed"))
    return {r["class"]: r["p"] for r in rejected.filter("dismissed").groupBy("class").agg(F.max("p").alias("p")).collect()}


def secret_spans(text: Column, limits: dict[int, float], widened: bool = False) -> Column:
    """``array<struct<start, place, end>>`` of all secrets, by start and then by the place of their kind in ``KINDS``.

    Spans are in code points, ``end`` exclusive.  Matches of one kind don't overlap.  Where a
    secret of known form is only a part of a run of encoding characters, the rest of the run is
    judged by itself.  What is too short for that is left out, or if ``widened`` belongs to the
    secret before it, or else to the one after it.
    """

    def dismissed(string: Column) -> Column:
        bound = F.lit(-1.0)
        for length, p in limits.items():
            bound = F.when(_length_class(string) == length, F.lit(p)).otherwise(bound)
        return randomness(string) <= bound

    def found(known: Column, rest: Column) -> Column:
        def joined(short: Column) -> Column:
            def with_short(s: Column) -> Column:
                before = F.get(F.filter(short, lambda p: (p["end"] == s["start"]) & ~p["follows"]), F.lit(0))
                after = F.get(F.filter(short, lambda p: p["start"] == s["end"]), F.lit(0))
                return F.struct(F.coalesce(before["start"], s["start"]).alias("start"), s["place"].alias("place"), F.coalesce(after["end"], s["end"]).alias("end"))

            return F.when(F.size(short) > 0, F.transform(known, with_short).cast(SPANS)).otherwise(known)

        whole = bind(F.filter(rest, lambda p: ~p["found"].rlike(CANDIDATE)), joined) if widened else known
        return F.sort_array(F.concat(whole, _spans("random", F.filter(rest, lambda p: _tested(p) & ~dismissed(p["found"])))))

    return _in_runs(text, found, F.sort_array(_assigned(text)))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs``, from its whole text; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", secret_spans(text, dismissal_limits(docs)).alias("secrets"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``MASK``; overlapping ones become one mask.

    Short remainders of a run go with the secret that they are joined to.

    ``n_chars`` follows where it is present.  All rows and other columns stay as they are.
    """
    spans = secret_spans(F.coalesce("text", F.lit("")), dismissal_limits(docs), widened=True)

    def masked(found: Column) -> Column:
        def step(s: Column, span: Column) -> Column:
            gap = F.when(span["start"] >= s["at"], F.concat(F.substring(F.col("text"), s["at"] + 1, span["start"] - s["at"]), F.lit(MASK))).otherwise("")
            return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.concat(s["out"], gap).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(found, start, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text"))))

    clean = docs.withColumn("text", bind(spans, lambda found: F.when(F.size(found) > 0, masked(found)).otherwise(F.col("text"))))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast(docs.schema["n_chars"].dataType)))
    return clean.select(docs.columns)
