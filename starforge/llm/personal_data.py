"""Personal data in texts, found with Spark's own functions.

Regular expressions propose spans and checks confirm them: Luhn for card numbers, mod-97 for
bank accounts (IBAN), value ranges for the rest. Words near a span, or near the list it stands
in, raise its score; numbers in the form of a social security number count only with such a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import ROW, read_table, store

# Countries by the length of their account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# A number ends at its country's length, whatever follows it.
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES.items()) + ")")

# Kind: pattern, score without context, context words. The first four are the base kinds.
# Look-behinds and possessive repeats match the same spans as the plain patterns, but keep
# long runs of letters or digits from being tried again at every place.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
              r"(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7, "ip|address|host|server"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|credit|payment"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
    "iban": (IBAN, 0.9, "iban|account|bank"),
    "ssn": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social|security"),
}
BASE_KINDS = ["email", "ip", "card", "phone"]
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
# A match has two characters at least, so its context reaches over this many others at most.
CONTEXT_MATCHES = CONTEXT_CHARS // 2


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """True if the digits pass the Luhn check."""
    numbers = F.transform(F.split(F.reverse(digits), ""),
                          lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
                              F.translate(d, "0123456789", "0246813579").cast("int")))
    return F.aggregate(numbers, F.lit(0), lambda total, d: total + d) % 10 == 0


def iban_valid(match: Column) -> Column:
    """True if the account number leaves 1 when divided by 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.when(
        c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda rest, v: F.when(
        v > 9, rest * 100 + v).otherwise(rest * 10 + v) % 97) == 1


def _confirmed(kind: Column, match: Column) -> Column:
    digits = _digits(match)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return (F.when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(16, 19), luhn_valid(digits))
                  .otherwise(False))
            .when(kind == "phone", F.length(digits).between(8, 15))
            .when(kind == "iban", iban_valid(match)).otherwise(True))


def _proposals(text: Column, kind: str) -> Column:
    """Matches of one kind in order, each with the length of the text since the last one.

    `near` tells whether a context word stands within CONTEXT_CHARS before or after the match,
    `apart` whether the match starts a new list: words or a long space part it from the last.
    """
    pattern, _, context = KINDS[kind]

    def left(value: Column) -> Column:
        return F.substring(value, 1, CONTEXT_CHARS)

    def right(value: Column) -> Column:
        return F.substring(value, -CONTEXT_CHARS, CONTEXT_CHARS)

    def spans(parts: Column) -> Column:
        def span(part: Column, i: Column) -> Column:
            earlier = F.least(i, F.lit(CONTEXT_MATCHES))
            before = F.array_join(F.transform(
                F.slice(parts, i - earlier + 1, earlier),
                lambda p: F.concat(right(p["gap"]), p["match"])), "")
            after = F.array_join(F.transform(
                F.slice(parts, i + 2, CONTEXT_MATCHES + 1),
                lambda p: F.concat(left(p["gap"]), F.coalesce(p["match"], F.lit("")))), "")
            around = F.concat(right(F.concat(before, right(part["gap"]))), F.lit(" "), left(after))
            return F.struct(
                F.lit(kind).alias("kind"), part["match"].alias("match"),
                F.length(part["gap"]).cast("long").alias("gap"),
                F.lower(around).rlike(rf"\b(?:{context})").alias("near"),
                ((F.length(part["gap"]) > CONTEXT_CHARS) | part["gap"].rlike(r"\p{L}"))
                .alias("apart"))
        return F.transform(parts, span)

    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.split(text, pattern, -1).alias("gap"))
    # The outer array binds the parts, so that the text is searched once and not for every match.
    return F.transform(F.array(parts), spans)[0]


def propose(docs: DataFrame) -> DataFrame:
    """doc_id, __row and all pattern matches of each row; the text itself is not kept."""
    text = F.coalesce("text", F.lit(""))
    found = [F.when(text.rlike(KINDS[kind][0]), _proposals(text, kind)) for kind in KINDS]
    lists = F.filter(F.array(*found), lambda one: one.isNotNull())
    return store(docs.select("doc_id", F.monotonically_increasing_id().alias(ROW),
                             lists.alias("found")), "proposals")


def confirmed_spans(proposals: DataFrame) -> DataFrame:
    """__row, kind, start, end, match and score of every confirmed span, in code points."""
    each = (proposals.select(ROW, F.explode("found").alias("list"))
            .select(ROW, F.posexplode("list").alias("place", "span"))
            .select(ROW, "place", "span.*").where("match is not null"))
    so_far = Window.partitionBy(ROW, "kind").orderBy("place")
    one_list = Window.partitionBy(ROW, "kind", "list")
    scores = F.lit(None)
    for kind, (_, score, _) in KINDS.items():
        scores = F.when(F.col("kind") == kind, F.lit(score)).otherwise(scores)
    return (each.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
            .withColumn("start", F.col("end") - F.length("match"))
            .withColumn("list", F.sum(F.col("apart").cast("int")).over(so_far))
            .withColumn("near", F.max("near").over(one_list))
            .where(_confirmed(F.col("kind"), F.col("match")))
            .withColumn("score", F.least(F.lit(1.0), scores + F.when(F.col("near"), CONTEXT_BONUS)
                                         .otherwise(0.0)))
            .where(F.col("score") >= MIN_SCORE)
            .select(ROW, "kind", "start", "end", "match", "score"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; a null text is empty."""
    proposals = propose(read_table(spark, base_dir, "documents"))
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    spans = confirmed_spans(proposals).groupBy(ROW).agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind")))
        .alias("all"))

    def joined(items: Column) -> Column:
        return F.concat_ws(",", F.transform(items, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    base = F.filter("all", lambda s: s["order"] <= len(BASE_KINDS))
    return proposals.select("doc_id", ROW).join(spans, ROW, "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}")
                    for kind in BASE_KINDS],
        F.sha2(F.coalesce(joined(base), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(joined(F.col("all")), F.lit("")).alias("spans"))
