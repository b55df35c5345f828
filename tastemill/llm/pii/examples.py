"""Generate training data for an unlabelled corpus by inserting synthetic values into its text.

A classifier trained on this data only learns the formats below. Use annotated texts for broader
coverage.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import arrow_schema, deterministic_uniform
from tastemill.llm.pii.candidates import iban_remainder
from tastemill.operators.ordering import hash_sample

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

_EXCERPT_CHARS = 120

# Template placeholders: {d3} expands to 3 characters from alphabet d, {l3-8} to 3-8 from alphabet l.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "l": string.ascii_lowercase,
    "U": string.ascii_uppercase,
    "x": string.ascii_letters + string.digits,
}

# (kind, prefixes, value templates), with "|" between alternatives. Kind None marks a hard negative.
_EXAMPLE_TEMPLATES = [
    (
        "spelled_email",
        "|mail |contact: ",
        "{l3-9} [at] {l4-9} [dot] com|{l3-6}.{l3-6}(at){l5}.org",
    ),
    (
        "spelled_email",
        "|write to ",
        "{l3-9} at {l4-9} dot {l2-3}|{l3-6}{d2}[at]{l4-9}[dot]net",
    ),
    (None, "|available |hosted ", "{l3-9} at {l4-9}.{l2-3}"),
    (
        "ipv6",
        "|host |ip: ",
        "2001:{h3-4}:{h1-4}:{h4}:{h2-4}:{h4}:{h1-4}:{h4}|fe80::{h4}:{h1-4}",
    ),
    (None, "|at ", "1{d1}:3{d1}:4{d1}|{d1}:0{d1}:5{d1}|{d1}:{d1}:{d1}|{l3} :: {l4}"),
    (
        "local_phone",
        "|call |Tel: ",
        "({n1}{d2}) {n3}-{d4}|{n1}{d2}-{n3}-{d4}|{n1}{d2}.{n3}.{d4}",
    ),
    ("local_phone", "|fax ", "0{n1} {d2} {d2} {d2} {d2}|0{n2-3} {d3} {d4}|0{n2} {d7}"),
    ("local_phone", "phone |mobile: |call me on ", "{n1}{d9}|{n3}-{d4}|{n3} {d3} {d3}"),
    ("national_id", "|SSN |social security number: ", "{d3}-{d2}-{d4}"),
    ("national_id", "SSN: |passport no. |taxpayer id ", "{d9}|{d3} {d2} {d4}|{d11}"),
    ("account", "||card |account: ", "{d16}|{d4} {d4} {d4} {d4}|{d4}.{d4}.{d4}.{d4}"),
    ("account", "account no. |Konto |card: ", "{d10-19}"),
    (
        None,
        "order |tracking no. |serial: |invoice #|SKU ",
        "{d7-19}|{d16}|{d3}-{d3}-{d4}",
    ),
    (
        None,
        "|on |since ",
        "20{d2}-0{n1}-1{d1}|1{d1}.0{n1}.19{d2}|19{d2}-20{d2}|19{d2} - 19{d2}",
    ),
    (
        None,
        "|$|total ",
        "{n1-3} {d3} {d3}|{n1-3}.{d3}.{d3}|{n5-8}.{d2}|{d1-2}.{d6-15}|{n1}{d6-8}",
    ),
    (
        None,
        "|timestamp |ISBN ",
        "1{d9}|1{d12}|978-{d1}-{d3}-{d5}-{d1}|{d2} {d2} {d1} {d3} {d1}",
    ),
    (None, "|version |build ", "{d1-2}.{d1-2}.{d4-5}.{d3-4}"),
    (
        "iban",
        "|IBAN |transfer to ",
        "DE00{d18}|FR00 {d4} {d4} {d4} {d4} {d4} {d3}|GB00{U4}{d14}",
    ),
    (None, "|part |serial ", "{U2}{d10-18}|{U2}{d2}{U4}{d8}"),
    (
        "secret",
        'token = "|API_KEY=|secret: |Bearer |TOKEN = "',
        "{h32-64}|{h40}|{H40}|{x20-48}",
    ),
    ("secret", "||key ", "AKIA{U8}{n2}{U6}|ghp_{x35}{d1}|sk-{d1}{x31-47}"),
    ("secret", "password: |pwd=|password = '", "{x8-16}|{l5-9}{d1-4}!|{l8-12}"),
    (None, '|commit |sha256: |md5 = "|checksum=', "{h32}|{h40}|{h64}|{H40}"),
    (None, "|id: ", "{h8}-{h4}-{h4}-{h4}-{h12}"),
    (None, "|id: |see /", "{l4-8}-{l3-8}-{l4-8}-20{d2}|{l6}_{l7}_{l4}_v{d1}"),
    (
        None,
        'name = "|note: |mode=|path: |width = ',
        "{l6-12}|{l4}.{l3-6}()|{l5-9}{d1-4}|{d6}",
    ),
    (None, "https:", "//{l4-9}.org/{l3-9}|//www.{l5}.com/{l6}/{l8}/{d4-8}"),
]


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled rows, each a corpus excerpt with synthetic PII or a hard negative.

    At most ``count`` short excerpts are collected. Documents and positions are sampled by hash.
    """
    start_pos = F.pmod(F.xxhash64("text"), F.greatest(F.length("text"), F.lit(1))) + 1
    excerpt = F.substr("text", start_pos.cast("int"), F.lit(_EXCERPT_CHARS))
    prose = F.regexp_extract(excerpt, r"^[\p{L} ,.]*", 0).alias("prose")
    sampled = (
        docs.where(deterministic_uniform(F.lit(seed), "text") * docs.count() < count)
        .select(prose)
        .distinct()
    )
    excerpts = hash_sample(sampled.dropna(), "prose", count, seed).collect()
    rng = random.Random(seed)
    rows = [
        _generate_example(rng, rng.choice(excerpts).prose if excerpts else "")
        for _ in range(count)
    ]
    return docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(LABELLED_SCHEMA))
    )


def _generate_example(rng: random.Random, prose: str) -> dict:
    def fill_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    kind, prefixes, templates = rng.choice(_EXAMPLE_TEMPLATES)
    prefix = rng.choice(prefixes.split("|"))
    value = re.sub(
        r"\{(\w)(\d+)(?:-(\d+))?\}", fill_placeholder, rng.choice(templates.split("|"))
    )
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    words = prose.split()
    insert_at = rng.randint(0, len(words))
    before = " ".join([*words[:insert_at], prefix])
    after = " ".join(
        [prefix[-1] if prefix.endswith(("'", '"')) else "", *words[insert_at:]]
    )
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return {"text": before + value + after, "spans": [span] if kind else []}
