"""Column expressions that extract candidate PII spans and their features.

All patterns are written to run in linear time and without recursion, even on very long runs of
letters or digits. Offsets are zero-based code point positions, with an exclusive end.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasongap.llm.columns import bind_once, running_total

CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """Finds matches of ``pattern`` that pass ``check``. ``hint`` names the prefilter to apply."""

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return the matching spans in ``text``.

        Each has a ``kind``, ``start``, ``end``, ``value``, and ``before`` and ``after`` context.
        """

        def build_spans(matches: Column, gaps: Column) -> Column:
            def build_span(end: Column, i: Column) -> Column:
                return F.struct(
                    F.lit(self.kind).alias("kind"),
                    (end - F.length(matches[i])).alias("start"),
                    end.alias("end"),
                    matches[i].alias("value"),
                    F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
                )

            lengths = F.transform(
                matches, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return F.transform(running_total(lengths), build_span)

        def locate_matches(matches: Column) -> Column:
            spans = bind_once(
                F.split(text, self.pattern), lambda gaps: build_spans(matches, gaps)
            )
            return F.when(F.size(matches) > 0, spans).otherwise(F.array())

        spans = bind_once(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches
        )
        return (
            F.filter(spans, lambda span: self.check(span["value"]))
            if self.check
            else spans
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that ``value`` has 13 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.reverse(F.split(_extract_digits(value), "")), to_luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Cheap prefilters that let most texts skip most of the regexes.
PREFILTERS = {
    "at_sign": lambda text: text.contains("@"),
    "at_word": lambda text: text.contains("at]") | text.contains("at)"),
    "digit": lambda text: text.rlike("[0-9]"),
    "assignment": lambda text: text.contains(":") | text.contains("="),
}

# Strict formats, which are treated as PII regardless of context.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?+[0-9])++", _is_card_number),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)

# Loose formats, which overlap each other and produce many false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "loose_email",
        "at_sign",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)*+",
    ),
    CandidateGenerator(
        "spelled_email",
        "at_word",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\w-]++)*+",
    ),
    CandidateGenerator(
        "loose_phone",
        "digit",
        r"(?<![\w+])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}+(?!\w)",
    ),
    CandidateGenerator(
        "loose_card", "digit", r"(?<!\w)[0-9]{4}(?:[ .-]?[0-9]){9,12}+(?!\w)"
    ),
    CandidateGenerator(
        "national_id", "digit", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z]{2}(?<!\w..)[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "ipv6",
        "assignment",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "secret", "digit", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"
    ),
    CandidateGenerator("password", "assignment", r"""(?<=[:=] ?["']?)[^\s"']{6,}+"""),
)

KINDS = tuple(generator.kind for generator in STRICT_GENERATORS + LOOSE_GENERATORS)

# Format features: the match count of each pattern in the candidate value.
_FORMAT_PATTERNS = (
    "(?s).",
    "[0-9]",
    r"\p{Ll}",
    r"\p{Lu}",
    "[0-9]+",
    "[ ]",
    "[.]",
    "[-_]",
    "[:]",
    "[/]",
    "[()]",
    r"[^\p{L}0-9 ._:/()-]",
    "^[+0]",
    r"^\p{XDigit}++$",
    r"\p{XDigit}{3}:|::",
    "^(?:19|20)[0-9]{2}[-/.]|^[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?:19|20)[0-9]{2}",
    "(?<![0-9])[0-9]{3}[-.][0-9]{4}$",
    "^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    r"(?:[.]|dot\W{1,2})\p{L}{2,6}$",
)

# Preceding keywords that indicate a value's category: contact, payment, identity, secret, non-PII.
_CONTEXT_KEYWORDS = (
    "call|phone|telephone|tel|fax|mobile|cell|dial|contact|reach|mail|email|write",
    "card|visa|mastercard|amex|iban|account|pay|transfer",
    "ssn|social security|taxpayer|passport|national id",
    "token|secret|key|apikey|password|passwd|pwd|bearer|credential|auth",
    "order|invoice|serial|isbn|tracking|ticket|item|ref|version|build|commit|sha256|md5|checksum",
)
_BEFORE_PATTERNS = (
    *(rf"(?i)(?<![a-z])(?:{cue})s?(?![a-z0-9])" for cue in _CONTEXT_KEYWORDS),
    r"""[:=] ?["']?$""",
    "[#$€£/] ?$",
)
_AFTER_PATTERNS = (r"(?i)^ ?(?:%|(?:km|kg|bytes|people|times|usd|eur)\b)", r"^[.,:/]\w")

MAX_COUNT = 63


def features(span: Column) -> Column:
    """Encode a candidate's kind, format and context as a feature vector of small integers."""
    groups = {
        "value": _FORMAT_PATTERNS,
        "before": _BEFORE_PATTERNS,
        "after": _AFTER_PATTERNS,
    }
    counts = (
        F.regexp_count(span[field], F.lit(p))
        for field, group in groups.items()
        for p in group
    )
    kind_one_hot = F.transform(
        F.lit(list(KINDS)), lambda kind: (kind == span["kind"]).cast("int")
    )
    vector = F.concat(
        kind_one_hot, F.array(_is_card_number(span["value"]).cast("int"), *counts)
    )
    return F.transform(vector, lambda count: F.least(count, F.lit(MAX_COUNT)))


def find_candidate_spans(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Return the candidate spans from all generators, ordered by generator and then by start."""
    names = sorted({generator.hint for generator in generators})

    def generate_spans(hints: Column) -> Column:
        spans = (
            F.when(hints[g.hint], g.spans(text)).otherwise(F.array())
            for g in generators
        )
        return F.concat(*spans)

    return bind_once(
        F.struct(*(PREFILTERS[name](text).alias(name) for name in names)),
        generate_spans,
    )
