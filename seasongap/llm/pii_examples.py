"""Synthetic training sentences for the PII detector, for use when no annotated data is available.

All values are randomly generated from format patterns, so none comes from a real person.
"""

import json
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each placeholder in a format pattern is replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_uppercase + string.digits,
}


class _ExampleTemplate(NamedTuple):
    """Pipe-separated patterns for a value and its context. ``kind=None`` marks non-PII."""

    kind: str | None
    before: str
    formats: str
    after: str = ""


_PHONE_PREFIXES = "call |phone: |Tel. |fax |mobile |reach me on |my cell is "
_SECRET_PREFIXES = (
    "token = \"|api_key=|secret: '|Bearer |AUTH_TOKEN=|my key is |password: "
)
_ID_PREFIXES = "|||order |invoice no. |serial: |tracking number |ticket |ref |item |id="
_HEX_FORMATS = "|".join("%" * length for length in (24, 32, 40, 64))
_ACCESS_KEY_FORMATS = f"~~_#{'*' * 24}|^^^^{'&' * 8}#{'&' * 7}|{'*' * 39}#"
_PLAIN_NUMBER_FORMATS = "|".join(
    "#" * length for length in (7, 8, 9, 9, 10, 11, 13, 15, 16, 16)
)

_EXAMPLE_TEMPLATES = (
    _ExampleTemplate(
        "loose_email",
        "|mail |write to ",
        "~~é~~@~~~~.~~|~ü~~.~~~@~~~.~~~|~~~~@~~ö~~.~~",
    ),
    _ExampleTemplate(
        "loose_email", "", "è~~.##@~~~~#.~~~~~~~.~~~|~~ñ~~~~~~.##@~~~~.~~~"
    ),
    _ExampleTemplate(
        "spelled_email",
        "|contact ",
        "~~~~ [at] ~~~~ [dot] ~~~|~~.~~~(at)~~~~.~~|~~~ (at) ~~~ dot ~~",
    ),
    _ExampleTemplate(
        "loose_phone",
        f"|||{_PHONE_PREFIXES}",
        "(###) ###-####|###-###-####|###.###.####|1-###-###-####",
    ),
    _ExampleTemplate(
        "loose_phone",
        _PHONE_PREFIXES,
        "0## #### ####|0# ## ## ## ##|##########|0###/######|###-####",
    ),
    _ExampleTemplate(
        "loose_card",
        "card |Visa |card number: |paid by Amex ",
        "#### #### #### ####|" + "#" * 16,
    ),
    _ExampleTemplate(
        "national_id", "|SSN |my social security number is ", "###-##-####"
    ),
    _ExampleTemplate(
        "national_id", "SSN: |taxpayer number |national id ", "#########|### ## ####"
    ),
    _ExampleTemplate(
        "iban",
        "|IBAN |account |transfer to ",
        "^^## #### #### #### #### ##|^^## ^^^^ #### #### ##",
    ),
    _ExampleTemplate(
        "iban",
        "IBAN: |account |pay to ",
        "^^####################|^^##^^^^##############",
    ),
    _ExampleTemplate(
        "ipv6",
        "|from |host ",
        "2001:%%%:%%%%:%:%%%%:%%%:%%%%:%%%%|2a0#:%%%%::%%|fe80::%%%:%%%%",
    ),
    _ExampleTemplate(
        "secret", _SECRET_PREFIXES, f"{_HEX_FORMATS}|{_ACCESS_KEY_FORMATS}"
    ),
    _ExampleTemplate("secret", "", _ACCESS_KEY_FORMATS),
    _ExampleTemplate(
        "password",
        'password: |password=|pwd=|passwd = "|secret: ',
        f"******##|^~~~~##!|~~~~~~#|**$*******|{'%' * 16}",
    ),
    _ExampleTemplate(None, _ID_PREFIXES, _PLAIN_NUMBER_FORMATS),
    _ExampleTemplate(None, f"|mail |{_PHONE_PREFIXES}", "#" * 16),
    _ExampleTemplate(
        None,
        _ID_PREFIXES,
        "####-####-####-####|##-#######|978-#-###-#####-#|^^##############",
    ),
    _ExampleTemplate(
        None,
        "|on |since ",
        "20##-0#-1#|1#.0#.19##|0#/1#/20##|19##-20##|20##-0#-2# 1#",
        "|:30",
    ),
    _ExampleTemplate(
        None,
        "|about |$|€ ",
        "# ### ###|###.###.###|#######.##|#.######|## ## ## ##",
        "| km| people",
    ),
    _ExampleTemplate(
        None,
        "|version |build ",
        "#.##.####.###|##.#.#####|###.###.##.###|##.###.###.##",
    ),
    _ExampleTemplate(None, "||commit |sha256: |checksum |md5=|/", _HEX_FORMATS),
    _ExampleTemplate(
        None,
        "|id |/",
        "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%|~~~~-~~~-~~~~~~-~~-20##|^~~~~_~~~~~_##_~~~~~~",
    ),
    _ExampleTemplate(
        None,
        "|at |took ",
        "1#:##:##|#:##:##|%%:%%:%%:%%:%%:%%|~~~@~~~~~|~~~~~@#.#.#|~~~ (at) ~~~~",
    ),
    _ExampleTemplate(
        None,
        'Note: |name=|title: "|http:|x = ',
        "^~~~~~~|~~~~~~~~,|//~~~~.~~~/~~|~~~(~,#)|~~~~~~#",
    ),
)


def generate_examples(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Deterministically generate ``num_rows`` rows of ``text`` with ground-truth ``spans``."""

    def sample_element(options: Column, *salt: Column) -> Column:
        return F.get(
            options, F.pmod(F.xxhash64("id", *salt), F.size(options)).cast("int")
        )

    def render_pattern(alternatives: Column, salt: str) -> Column:
        alphabets = F.create_map(
            *(F.lit(x) for pair in _ALPHABETS.items() for x in pair)
        )

        def render_char(char: Column, position: Column) -> Column:
            return F.coalesce(
                sample_element(F.split(alphabets[char], ""), F.lit(salt), position),
                char,
            )

        pattern = sample_element(F.split(alternatives, r"\|"), F.lit(salt))
        return F.array_join(F.transform(F.split(pattern, ""), render_char), "")

    templates = F.from_json(
        F.lit(json.dumps([template._asdict() for template in _EXAMPLE_TEMPLATES])),
        "ARRAY<STRUCT<kind: STRING, before: STRING, formats: STRING, after: STRING>>",
    )
    sampled_df = spark.range(num_rows).select(
        "id", F.inline(F.array(sample_element(templates)))
    )
    prefix = render_pattern(F.lit("|^~~ ~~~~~ |~~~~~~ ~~, ~~~~ "), "lead")
    suffix = render_pattern(F.lit('|.| ~~~ ~~~~~|, ~~|" ~~'), "tail")
    parts_df = sampled_df.select(
        "kind",
        F.concat(prefix, render_pattern(F.col("before"), "before")).alias("before"),
        render_pattern(F.col("formats"), "value").alias("value"),
        F.concat(render_pattern(F.col("after"), "after"), suffix).alias("after"),
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )
