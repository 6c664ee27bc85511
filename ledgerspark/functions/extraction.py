"""Column expressions that read a transaction out of an alert's text.

``text`` is always the stripped message (``text.strip_text``); ``lowered`` is ``lower(text)``.
Each function is a pure expression, so the jobs evaluate them inside one narrow projection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules
from .text import collapse_spaces, first_match, non_empty, title_words

AMOUNT_TYPE = "decimal(18,2)"


def _word_array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _contains_any(lowered: Column, substrings: list[str]) -> Column:
    cond = F.lit(False)
    for s in substrings:
        cond = cond | lowered.contains(s)
    return cond


def _matches_any(lowered: Column, patterns: list[str]) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | lowered.rlike(p)
    return cond


def _extract(col: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(col, pattern, group)


def _to_amount(number_text: Column) -> Column:
    """Digits with commas removed, as decimal(18,2); NULL when empty or too large."""
    return F.replace(number_text, F.lit(","), F.lit("")).try_cast(AMOUNT_TYPE)


# --- primary rules ---------------------------------------------------------------------------

def is_noise(lowered: Column) -> Column:
    """Rich-card payloads, declined or future debits, and opt-out promotions without a movement of money."""
    opt_out = lowered.contains(rules.OPT_OUT_SUBSTRING) & ~_contains_any(lowered, rules.OPT_OUT_UNLESS)
    return _contains_any(lowered, rules.NOISE_SUBSTRINGS) | opt_out


def has_expense_word(lowered: Column) -> Column:
    return lowered.rlike(rules.whole_words(rules.EXPENSE_WORDS, rules.NOT_WS))


def has_income_word(lowered: Column) -> Column:
    return lowered.rlike(rules.whole_words(rules.INCOME_WORDS, rules.NOT_WS))


def _marker_number(text: Column, pattern: str) -> Column:
    """The number inside the first match of ``pattern``: one scan of the text, then a short match."""
    return F.regexp_extract(first_match(text, pattern), rules.NUMBER, 0)


def primary_amount(text: Column) -> Column:
    """Amount by the primary preference: lower-case marker pass first, then any marker on either side."""
    first = _marker_number(text, rules.AMOUNT_LOWER_MARKER)
    second = _marker_number(text, rules.AMOUNT_ANY_MARKER)
    return _to_amount(F.coalesce(first, second))


def strict_amount(text: Column) -> Column:
    """Leftmost number after a marker (any case); else the primary amount."""
    after = _marker_number(text, rules.AMOUNT_AFTER_MARKER)
    return F.when(after.isNotNull(), _to_amount(after)).otherwise(primary_amount(text))


def primary_direction(lowered: Column) -> Column:
    """Expense or Income from whole-token words; with both, ``debited`` then ``credited`` decide; else NULL."""
    return direction_of(lowered, has_expense_word(lowered), has_income_word(lowered))


def direction_of(lowered: Column, exp: Column, inc: Column) -> Column:
    """``primary_direction`` where it is known whether the text has expense and income words."""
    padded = F.concat(F.lit(" "), lowered, F.lit(" "))
    both = (F.when(padded.contains(" debited "), "Expense")
            .when(padded.contains(" credited "), "Income")
            .otherwise("Expense"))
    return (F.when(exp & ~inc, "Expense")
            .when(inc & ~exp, "Income")
            .when(exp & inc, both))


def clean_merchant(raw: Column) -> Column:
    """Collapse spaces, strip edge punctuation, cut a UPI tail, title-case; NULL when nothing is left."""
    edges = "^[" + rules.MERCHANT_EDGE_CHARS + "]+|[" + rules.MERCHANT_EDGE_CHARS + "]+$"
    m = F.regexp_replace(collapse_spaces(raw), edges, "")
    m = F.regexp_replace(F.regexp_replace(m, rules.MERCHANT_UPI_TAIL, ""), edges, "")
    return non_empty(title_words(m))


def _first_group(text: Column, patterns: list[str]) -> Column:
    return F.coalesce(*[first_match(text, p, 1) for p in patterns])


def primary_merchant(text: Column, direction: Column) -> Column:
    """Merchant by the direction's phrase rules (first rule that matches), cleaned."""
    raw = (F.when(direction == "Expense", _first_group(text, rules.EXPENSE_MERCHANT_PATTERNS))
           .when(direction == "Income", _first_group(text, rules.INCOME_MERCHANT_PATTERNS)))
    return clean_merchant(raw)


def date_wording(text: Column) -> Column:
    """The part of the body that ``body_date`` reads, so that it need not search the whole text for each field."""
    return first_match(text, rules.BODY_DATE)


def body_date(text: Column) -> Column:
    """The first day-first date after ``on`` in the body, at midnight UTC; NULL if absent or invalid."""
    day = _extract(text, rules.BODY_DATE, 1)
    month_text = F.lower(_extract(text, rules.BODY_DATE, 2))
    year_text = _extract(text, rules.BODY_DATE, 3)
    month = F.when(month_text.rlike("^[0-9]+$"), month_text.try_cast("int")).otherwise(
        F.array_position(F.array(*map(F.lit, rules.MONTH_NAMES)), F.substring(month_text, 1, 3)).cast("int"))
    year = (F.when(F.length(year_text) == 2, year_text.try_cast("int") + 2000)
            .when(F.length(year_text) == 4, year_text.try_cast("int")))
    as_text = F.concat_ws("-", year.cast("string"), month.cast("string"), day)
    parsed = F.try_to_date(as_text, "yyyy-M-d")
    return F.when((day != "") & year.isNotNull() & (month >= 1), parsed.cast("timestamp"))


def transaction_date(text: Column, message_time: Column) -> Column:
    return F.coalesce(body_date(text), message_time)


# --- fallback rules --------------------------------------------------------------------------

def is_institutional(lowered: Column) -> Column:
    return _matches_any(lowered, rules.INSTITUTIONAL_PATTERNS)


def fallback_amount(text: Column) -> Column:
    """The first ``rs``/``rs.``/``inr`` amount at a word start; NULL if that first match has no digit."""
    return _to_amount(_extract(text, rules.FALLBACK_AMOUNT, 1))


def is_financial(lowered: Column, text: Column) -> Column:
    """Fallback gate: no institutional pattern, a financial word, and a fallback amount."""
    return has_financial_wording(lowered) & fallback_amount(text).isNotNull()


def has_financial_wording(lowered: Column) -> Column:
    """A financial word and no institutional pattern."""
    return _contains_any(lowered, rules.FINANCIAL_SUBSTRINGS) & ~is_institutional(lowered)


def fallback_direction(lowered: Column) -> Column:
    both = lowered.contains("debited") & lowered.contains("credited")
    income = (_contains_any(lowered, rules.FALLBACK_INCOME_SUBSTRINGS)
              | lowered.rlike(rules.FALLBACK_INCOME_PHRASE))
    return F.when(both, "Expense").when(income, "Income").otherwise("Expense")


def fallback_merchant(text: Column) -> Column:
    """Text after the first preposition, cut at a reference word, case kept; NULL when empty."""
    collapsed = F.regexp_replace(collapse_spaces(text), "^ +| +$", "")
    cand = F.regexp_replace(_extract(collapsed, rules.FALLBACK_MERCHANT, 1), "^ +| +$", "")
    cut = F.regexp_replace(F.regexp_replace(cand, rules.FALLBACK_MERCHANT_CUT, ""), "^ +| +$", "")
    return non_empty(cut)


# --- categories ------------------------------------------------------------------------------

#: The one-word keywords of all categories, as whole words.
KEYWORDS = rules.whole_words(sorted({k for keywords in rules.CATEGORY_KEYWORDS.values() for k in keywords if " " not in k}), rules.WORD_CHAR)


def _phrase_pattern(phrase: str) -> str:
    return r"\b" + re.escape(phrase).replace("\\ ", " ") + r"\b"


def keyword_category_expr(lowered: Column, words: Column) -> Column:
    """Category from the lower-cased text and the keywords in it (``regexp_extract_all(lowered, KEYWORDS)``).

    The text is searched once for the one-word keywords of all categories; which category they belong to is
    an array overlap. Only the few multi-word keywords need a pattern each, tried after a substring test.
    """
    personal = ((F.arrays_overlap(words, _word_array(["mr", "mrs", "shri", "smt"]))
                 & lowered.rlike(rules.PERSONAL_PATTERNS[0]))
                | (lowered.contains("upi:") & lowered.rlike(rules.PERSONAL_PATTERNS[1])))
    expr = F.when(personal, F.lit("Personal"))
    for category, keywords in rules.CATEGORY_KEYWORDS.items():
        single = [k for k in keywords if " " not in k]
        cond = F.arrays_overlap(words, _word_array(single))
        for phrase in (k for k in keywords if " " in k):
            cond = cond | (lowered.contains(phrase) & lowered.rlike(_phrase_pattern(phrase)))
        expr = expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(rules.DEFAULT_CATEGORY))


def with_keyword_category(df, text: str, out: str = "category", when: Column | None = None):
    """Adds ``out``: the keyword category of column ``text`` (rows where ``when`` is false get NULL).

    The keywords are found in their own projection, once per row, before the ordered rules use them.
    """
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))
    staged = df.withColumn("_kw_lower", lowered).withColumn(
        "_kw_words", F.regexp_extract_all(F.col("_kw_lower"), F.lit(KEYWORDS), 0))
    category = keyword_category_expr(F.col("_kw_lower"), F.col("_kw_words"))
    if when is not None:
        category = F.when(when, category)
    return staged.withColumn(out, category).drop("_kw_lower", "_kw_words")


def keyword_category(text: Column) -> Column:
    """Category of one text column by the ordered rules (prefer ``with_keyword_category`` in jobs)."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return keyword_category_expr(lowered, F.regexp_extract_all(lowered, F.lit(KEYWORDS), 0))
