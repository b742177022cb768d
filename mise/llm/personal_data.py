"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Card numbers must pass the Luhn check and bank accounts the mod-97 check; addresses and
phone numbers are tested by the size of their parts.  A word such as "phone" or "card"
shortly before a span raises its score from 0.6 to 0.9.

Everything is built-in column functions.  Null texts count as empty; an empty text has no
spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.spans import Rule, find_spans, listed


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid_ip(match: Column) -> Column:
    """Four parts of at most 255 each, leading zeros allowed."""
    return F.forall(F.split(match, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _valid_card(match: Column) -> Column:
    return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))


def _valid_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _valid_account(match: Column) -> Column:
    """The number that an account's letters and digits spell, country and check digits
    last, leaves 1 when divided by 97.  The pattern has checked its length."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    letters = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    rest = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0), lambda r, c: F.when(
        c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


_NAME = "[A-Za-z0-9._%+-]"

# Length of an international bank account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH CR HR LI LV", 22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                    for length, countries in ACCOUNT_LENGTHS.items())

RULES = [
    Rule("email", rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True),
         "e-?mail|mail|contact|write"),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _valid_ip, "ip|host|server|address"),
    Rule("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", _valid_card, "card|credit|visa|payment"),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _valid_phone, "phone|tel|call|mobile|fax"),
    Rule("account", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", _valid_account,
         "iban|account|bank"),
]
BASE = ["email", "ip", "card", "phone"]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and one array of spans (start, end, score) per kind, for every row."""
    return find_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), RULES).drop("text")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    kinds = [r.kind for r in RULES]
    best = F.array_max(F.transform(F.concat(*kinds), lambda s: s["score"]))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE],
                        F.sha2(listed(BASE, by_start=False), 256).alias("base_sha256"),
                        listed(kinds, by_start=False).alias("spans"), best.alias("best_score"))
