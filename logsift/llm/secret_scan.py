"""Finds secrets in whole texts: known forms by pattern, others by how random they look.

A run of letters, digits and key characters counts as random when a character
Markov model of random strings explains it better than one of ordinary words
and identifiers.  Both models are trained on strings that the patterns label,
and strings held out of the training set how much better it must be.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.frames import in_training_fold, read_documents, sample_rows
from logsift.llm.text_columns import constant_array, let, log_ratios
from logsift.session import stored

# Kind, pattern, the group that holds the secret, and its least length, in the order of equal starts.
KNOWN_FORMS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Ordinary words and identifiers are taken from shorter strings, so an unknown secret never counts as one.
ORDINARY = r"\b[A-Za-z][A-Za-z0-9_]{3,14}\b"
# A stretch of random parts of a run: the parts are split at slashes and equals signs, ordinary ones are blanked.
STRETCH = r"[A-Za-z0-9+_-][A-Za-z0-9+/_=-]{18,}[A-Za-z0-9+_=-]"
# Parts of at most this many characters are too short to tell, and belong to what surrounds them.
TELLING = 4
# At least so many characters of a text, up to a place that no secret spans: a character that no pattern has, or a
# space between a letter or digit and anything but a space, colon or equals sign.
BLOCK = r"""(?s).{1,2000}(?:(?![^A-Za-z0-9+/_.=:"'\x20-]|(?<=[A-Za-z0-9])\x20[^\x20:=]).)*+"""
# Character codes 0 to 127 in pairs.
PAIRS = 1 << 14
SPANS = "array<struct<start:bigint,place:int,stop:bigint,kind:string>>"


def _spans(text: Column, kind: str, place: int, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's matches, leftmost first and without overlap; matches with too short a group are dropped.

    The text between matches and the matches themselves add up to their offsets.
    """
    nothing = F.array().cast(SPANS)

    def located(found: Column) -> Column:
        gaps, values = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        begin = F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("spans"))

        def step(seen: Column, match: Column) -> Column:
            start = seen["at"] + match["gap"]
            stop = start + match["length"]
            span = F.struct(start.alias("start"), F.lit(place).alias("place"), stop.alias("stop"), F.lit(kind).alias("kind"))
            spans = F.when(match["secret"] >= least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
            return F.struct(stop.alias("at"), spans.alias("spans"))

        size = lambda value: F.char_length(value).cast("bigint")
        matches = F.transform(
            F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("g"), found.alias("f"), values.alias("v")),
            lambda m: F.struct(size(m["g"]).alias("gap"), size(m["f"]).alias("length"), size(m["v"]).alias("secret")),
        )
        return F.aggregate(matches, begin, step, lambda seen: seen["spans"])

    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(every, lambda found: F.when(F.size(found) > 0, located(found)).otherwise(nothing))


def _piece(text: Column, start: Column, length: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), length.cast("int"))


def _pairs(value: Column) -> Column:
    """Numbers of the neighbouring ASCII letters and digits of a string."""

    def within(part: Column) -> Column:
        codes = F.transform(F.split(part, ""), lambda c: F.ascii(c))
        return let(codes, lambda c: F.transform(F.slice(c, 2, F.greatest(F.size(c), F.lit(1))), lambda x, i: F.get(c, i) * 128 + x))

    return F.flatten(F.transform(F.filter(F.split(value, "[^A-Za-z0-9]+"), lambda part: part != ""), within))


def _mean_ratio(value: Column, ratios: Column) -> Column:
    """Mean log-ratio of a string's pairs; null if it has none."""
    total = lambda p: F.aggregate(p, F.lit(0.0), lambda seen, pair: seen + F.get(ratios, pair))
    return let(_pairs(value), lambda p: F.when(F.size(p) > 0, total(p) / F.size(p)))


def random_string_ratios(samples: DataFrame, smoothing: float = 0.2) -> Column:
    """Log-ratios of each character after another, between random strings and ordinary ones.

    ``samples`` has ``value`` and ``is_random``.  Characters outside ASCII are
    left out.
    """
    pairs = samples.where(~F.col("value").rlike(r"[^\x00-\x7F]")).select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count_if("is_random").alias("target"), F.count_if(~F.col("is_random")).alias("other"))
    return log_ratios(counts, PAIRS, smoothing, outcomes=128)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(value, is_random): secrets of a known form in the texts, and the ordinary words of the rest."""
    text = F.coalesce("text", F.lit(""))
    secrets = [F.regexp_extract_all(text, F.lit(p), F.lit(g)) for _, p, g, _ in KNOWN_FORMS]
    least = min(form[3] for form in KNOWN_FORMS[1:])
    rest = reduce(lambda t, form: F.regexp_replace(t, form[1], " "), KNOWN_FORMS, text)
    found = docs.select(
        F.filter(F.array_distinct(F.concat(*secrets)), lambda v: F.char_length(v) >= least).alias("random"),
        F.array_distinct(F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))).alias("ordinary"),
    )
    return found.select(F.explode("random").alias("value"), F.lit(True).alias("is_random")).union(
        found.select(F.explode("ordinary").alias("value"), F.lit(False).alias("is_random"))
    )


def _without(run: Column, spans: Column) -> Column:
    """The parts of at least 20 characters that ``spans`` leave of a run."""
    touching = F.sort_array(F.filter(spans, lambda s: (s["start"] < run["stop"]) & (run["start"] < s["stop"])))
    part = lambda start, stop: F.filter(
        F.array(F.struct(start.alias("start"), run["place"].alias("place"), stop.alias("stop"), run["kind"].alias("kind"))),
        lambda p: p["stop"] - p["start"] >= 20,
    )
    begin = F.struct(run["start"].alias("at"), F.array().cast(SPANS).alias("parts"))
    step = lambda seen, s: F.struct(
        F.greatest(seen["at"], s["stop"]).alias("at"), F.concat(seen["parts"], part(seen["at"], s["start"])).alias("parts")
    )
    return F.aggregate(touching, begin, step, lambda seen: F.concat(seen["parts"], part(seen["at"], run["stop"])))


def _random_spans(text: Column, run: Column, ratios: Column, min_ratio: float) -> Column:
    """Spans of a run that look random: stretches of its parts, or else the whole run.

    A key behind a path is found without the path, and a key that has slashes
    of its own is found whole.
    """
    random = lambda value: F.coalesce(_mean_ratio(value, ratios) >= min_ratio, F.lit(False))

    def found(value: Column) -> Column:
        parts = F.transform(
            F.split(value, "(?<=[/=])"),
            lambda part: F.when((F.char_length(part) <= TELLING) | random(part), part).otherwise(F.repeat(F.lit(" "), F.char_length(part))),
        )
        stretches = let(F.array_join(parts, ""), lambda left: F.filter(
            _spans(left, RANDOM, len(KNOWN_FORMS), STRETCH, 0, 20),
            lambda s: random(_piece(left, s["start"], s["stop"] - s["start"])),
        ))
        moved = lambda s: F.struct(
            (s["start"] + run["start"]).alias("start"), s["place"].alias("place"), (s["stop"] + run["start"]).alias("stop"), s["kind"].alias("kind")
        )
        whole = F.when(random(value), F.array(run)).otherwise(F.array().cast(SPANS))
        return let(stretches, lambda s: F.when(F.size(s) > 0, F.transform(s, moved)).otherwise(whole))

    return let(_piece(text, run["start"], run["stop"] - run["start"]), found)


def _secrets(text: Column, ratios: Column, min_ratio: float) -> Column:
    """Spans of known forms and random strings in a text, by start and then by kind."""
    known = F.concat(*[_spans(text, kind, i, *form) for i, (kind, *form) in enumerate(KNOWN_FORMS)])
    runs = _spans(text, RANDOM, len(KNOWN_FORMS), CANDIDATE, 0, 20)

    def with_random(spans: Column) -> Column:
        rest = F.flatten(F.transform(runs, lambda r: _without(r, spans)))
        random = F.transform(rest, lambda r: _random_spans(text, r, ratios, min_ratio))
        return F.sort_array(F.concat(spans, F.flatten(random)))

    return let(known, with_random)


def _blocks(text: Column) -> Column:
    """The text in order, cut where no secret is cut.

    Each step works on one block, so a long list of keys takes time in
    proportion to its length.
    """
    return F.regexp_extract_all(text, F.lit(BLOCK), F.lit(0))


def find_secrets(docs: DataFrame, ratios: Column, min_ratio: float = 0.0) -> DataFrame:
    """``docs`` with ``secrets``: the spans of each text, ordered by start and then by kind.

    A span has start and stop (characters, stop exclusive), kind, and place,
    the kind's rank among equal starts.  A ``random`` span has at least 20
    characters whose mean log-ratio is ``min_ratio`` or more, and lies in what
    the spans of known forms leave of a run.  A null text has none.  A column
    called ``secrets`` is replaced.
    """

    def moved(block: Column, by: Column) -> Column:
        shifted = lambda s: F.struct(
            (s["start"] + by).alias("start"), s["place"].alias("place"), (s["stop"] + by).alias("stop"), s["kind"].alias("kind")
        )
        return F.transform(_secrets(block, ratios, min_ratio), shifted)

    def located(blocks: Column) -> Column:
        step = lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + F.char_length(block)))
        starts = F.aggregate(blocks, F.array(F.lit(0).cast("bigint")), step)
        return let(starts, lambda at: F.flatten(F.transform(blocks, lambda block, i: moved(block, F.get(at, i)))))

    return docs.withColumn("secrets", let(_blocks(F.coalesce("text", F.lit(""))), located))


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:stop joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redact(docs: DataFrame, ratios: Column, min_ratio: float = 0.0, mask: str = "<secret>") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``.

    Secrets are those of ``find_secrets``.  Overlapping ones are replaced once.
    Texts without secrets, and null, stay as they are.
    """

    def masked(block: Column, spans: Column) -> Column:
        begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))

        def step(seen: Column, span: Column) -> Column:
            before = F.concat(_piece(block, seen["at"], span["start"] - seen["at"]), F.lit(mask))
            joined = F.when(span["start"] >= seen["at"], F.concat(seen["text"], before)).otherwise(seen["text"])
            return F.struct(F.greatest(seen["at"], span["stop"]).alias("at"), joined.alias("text"))

        rest = lambda seen: F.concat(seen["text"], _piece(block, seen["at"], F.char_length(block) - seen["at"]))
        return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(block)

    clean = F.transform(_blocks(F.col("text")), lambda block: let(_secrets(block, ratios, min_ratio), lambda s: masked(block, s)))
    return docs.withColumn("text", F.array_join(clean, ""))


def trained_ratios(docs: DataFrame, training_rows: int = 6000) -> Column:
    """Log-ratios learned from at most ``training_rows`` of the documents, less the least that a random string must reach.

    Strings are learned in capitals too, as keys and identifiers come in both.
    The least ratio lies between the highest of the ordinary strings held out
    and the lowest of the random ones, a little nearer to the ordinary, because
    a missed secret does more harm than a masked word.  Without held-out
    secrets there is nothing to learn from, and no string counts as random.
    """
    labelled = labelled_strings(sample_rows(docs.select("doc_id", "text"), "doc_id", training_rows))
    both = F.explode(F.array("value", F.upper("value"))).alias("value")
    samples = stored(labelled.select(both, "is_random").distinct(), "labelled-strings")
    learned = in_training_fold(F.lower("value"))
    ratios = random_string_ratios(samples.where(learned))
    held_out = samples.where(~learned).select("is_random", _mean_ratio(F.col("value"), ratios).alias("ratio"))
    tail = lambda part, share: F.percentile_approx(F.when(part, F.col("ratio")), share, 10_000)
    ordinary, random = held_out.select(tail(~F.col("is_random"), 0.999), tail(F.col("is_random"), 0.01)).first()
    if random is None:
        return constant_array([-1.0] * PAIRS)
    values = docs.sparkSession.range(1).select(ratios).first()[0]
    least = (ordinary or 0.0) + 0.4 * (random - (ordinary or 0.0))
    return constant_array(value - least for value in values)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_secrets(docs, trained_ratios(docs)).select("doc_id", "secrets")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind, *_ in KNOWN_FORMS],
        F.sha2(span_list(known), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )
