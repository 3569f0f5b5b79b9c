"""Synthetic training data for the PII detector when no annotations exist: fake values inserted into corpus text."""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from txlake.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    UNITS,
    extract_digits,
    luhn_remainder,
)
from txlake.llm.scratch import stored
from txlake.llm.spans import let

DEFAULT_NUM_EXAMPLES = 8_000
_SNIPPET_CHARACTERS = 90

# Placeholders: # is a digit, ^ a hex digit, ~ a short word, % a number below 256, and a final ! the Luhn check digit.
# These formats are PII in any context. A card number with an incorrect digit still identifies the card.
PII_TEMPLATES = {
    "email": (
        "~.~@~.example.com",
        "~é~##@~.org",
        "~## [at] ~ [dot] net",
        "~(at)~.com",
        "~ at ~ dot org",
        "~ @ ~.com",
        "~.~ [at] ~.example",
        "~_#@~#.example",
    ),
    "ip": (
        "%.%.%.%",
        "%[.]%[.]%[.]%",
        "%.%.%[.]%",
        "2001:db8:^^^^:^^^:^^^^:^^:^^^^:^^^^",
        "2001:db8::^^^^:^^^",
    ),
    "card": (
        "###############!",
        "################",
        "#### #### #### ###!",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.###!",
        "3### ###### ####!",
        "3#############!",
    ),
    "phone": (
        "+1 (###) 555-####",
        "(###) 555-####",
        "###-555-####",
        "###.555.####",
        "+## ## #### ####",
        "0## #### ####",
        "0# ## ## ## ##",
        "+###########",
        "(##) ####-####",
        "+## ### ### ###",
    ),
}
# These formats are PII only when preceded by a context keyword of the same kind.
CONTEXT_DEPENDENT_TEMPLATES = {
    "card": ("4############", "##################!"),
    "phone": ("##########", "###-####", "### ### ###", "########"),
}
# Hard negatives that resemble PII, keyed by the topic of the context keyword they require, if any.
NON_PII_TEMPLATES = {
    "release": ("#.#.#.%", "%.%.%.%"),
    "reference": (
        "################",
        "####-####-####-####",
        "###-###-####",
        "##########",
        "###############",
    ),
    None: (
        "20##-0#-1#",
        "1#.0#.20##",
        "20##-0#-2# 1#:3#",
        "1#:2#:3#",
        "19##-20##",
        "19## 19## 20## 20##",
        "1#########",
        "1############",
        "978-#-###-#####-#",
        "1##################",
        "#.################",
        "##.#######",
        "v#.#.#.##",
        "#.#.#.#.#.##",
        "# ### ### ###",
        "##.###.###",
        "$########",
        "########",
        "###-####",
        "## ## ##",
        "9##.%.8##.%",
        "~@#.%.#",
        "~@2x.png",
        "~ at ~ dot ~",
        "^^^a##############f^^^^",
        "^^c##########e^^",
        "########-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
        "~/################/~",
    ),
}
QUANTITY_TEMPLATES = ("### ### ###", "%.%.%.%", "################", "##########")


def _iter_template_specs() -> Iterator[dict]:
    """Yield each template with its PII kind (None for non-PII) and its possible prefixes and suffixes."""

    def build_spec(
        template: str,
        kind: str | None,
        topic: str | None = None,
        units: tuple[str, ...] = (),
    ) -> dict:
        prefixes = [
            keyword + sep
            for keyword in CONTEXT_KEYWORDS.get(topic, ())
            for sep in (" ", ": ", " no. ")
        ]
        return {
            "form": template,
            "kind": kind,
            "cues": prefixes or [""],
            "units": [f" {unit}" for unit in units] or [""],
        }

    for kind, templates in PII_TEMPLATES.items():
        yield from (
            build_spec(template, kind, topic)
            for template in templates
            for topic in (kind, None)
        )
    for kind, templates in CONTEXT_DEPENDENT_TEMPLATES.items():
        yield from (build_spec(template, kind, kind) for template in templates)
    for topic, templates in NON_PII_TEMPLATES.items():
        yield from (build_spec(template, None, topic) for template in templates)
    yield from (
        build_spec(template, None, units=UNITS) for template in QUANTITY_TEMPLATES
    )


def _seeded_randint(upper_bound: Column | int, *seeds: Column) -> Column:
    return pmod(xxhash64(*seeds), lit(upper_bound)).cast("int")


def _seeded_choice(choices: Column, *seeds: Column) -> Column:
    return choices[_seeded_randint(size(choices), *seeds)]


def _fill_template(template: Column, seed: Column) -> Column:
    def fill_placeholder(char: Column, position: Column) -> Column:
        letter_indices = sequence(lit(0), _seeded_randint(9, seed, position) + 1)
        letters = transform(
            letter_indices,
            lambda i: F.char(_seeded_randint(26, seed, position, i) + ord("a")),
        )
        return (
            when(char == "#", _seeded_randint(10, seed, position).cast("string"))
            .when(char == "^", lower(F.hex(_seeded_randint(16, seed, position))))
            .when(char == "~", array_join(letters, ""))
            .when(char == "%", _seeded_randint(256, seed, position).cast("string"))
            .otherwise(char)
        )

    def fill_check_digit(value: Column) -> Column:
        check_digit = (
            10 - luhn_remainder(concat(extract_digits(value), lit("0")))
        ) % 10
        return replace(value, lit("!"), check_digit.cast("string"))

    return let(
        array_join(transform(split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )


def _generate_synthetic_value(seed: Column) -> Column:
    """Return a struct of a synthetic ``value``, its ``kind``, its prefix (``cue``) and its suffix (``unit``)."""
    schema = (
        "array<struct<form:string,kind:string,cues:array<string>,units:array<string>>>"
    )
    return let(
        _seeded_choice(
            from_json(lit(json.dumps(list(_iter_template_specs()))), schema), seed
        ),
        lambda spec: struct(
            spec["kind"].alias("kind"),
            _seeded_choice(spec["cues"], seed, lit("cue")).alias("cue"),
            _fill_template(spec["form"], seed).alias("value"),
            _seeded_choice(spec["units"], seed, lit("unit")).alias("unit"),
        ),
    )


def _sample_snippets(documents: DataFrame, num_examples: int) -> DataFrame:
    """Return at least ``num_examples`` rows of a ``seed`` and a snippet (``words``) with digits and @ signs removed."""
    text = coalesce("text", lit(""))
    seed = xxhash64("doc_id")
    start = (
        _seeded_randint(greatest(length(text) - _SNIPPET_CHARACTERS, lit(1)), seed) + 1
    )
    # Downsample first so that the data sent to the final sort and limit does not grow with the number of tasks.
    downsampled = documents.where(
        _seeded_randint(
            max(documents.count() // (2 * num_examples), 1), seed, lit("kept")
        )
        == 0
    )
    snippets = downsampled.select(seed, substr(text, start, lit(_SNIPPET_CHARACTERS)))
    empty_snippet = documents.sparkSession.range(1, numPartitions=1).withColumn(
        "words", lit("")
    )
    sample = (
        snippets.union(empty_snippet)
        .toDF("seed", "words")
        .orderBy("seed", "words")
        .limit(num_examples)
    )
    sample = stored(sample.distinct(), "snippets")
    copy_index = explode(sequence(lit(1), lit(ceil(num_examples / sample.count()))))
    words = regexp_replace(make_valid_utf8("words"), "[0-9@]", "")
    return sample.withColumn("copy", copy_index).select(
        xxhash64("*").alias("seed"), words.alias("words")
    )


def generate_synthetic_examples(
    documents: DataFrame, num_examples: int = DEFAULT_NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans``: at least ``num_examples``, and fewer than twice that.

    Each text is a snippet of a sampled document with two PII or non-PII values inserted, sometimes adjacent. The
    output is deterministic for the same documents and ``seed``. An empty input yields the values without snippets.
    """
    row_seed = xxhash64("seed", lit(seed))
    segment_length = _SNIPPET_CHARACTERS // 3
    head, middle, tail = (
        substring("words", 1 + i * segment_length, segment_length) for i in range(3)
    )
    separator = when(_seeded_randint(5, row_seed) == 0, " ").otherwise(
        concat(lit(" "), middle, lit(" "))
    )
    synthetic_values = transform(
        array(xxhash64(row_seed, lit(1)), xxhash64(row_seed, lit(2))),
        _generate_synthetic_value,
    )
    snippets = stored(
        _sample_snippets(documents, num_examples).withColumn(
            "planted", synthetic_values
        ),
        "plantings",
    )

    first = col("planted")[0]
    second = col("planted")[1]
    terminator = _seeded_choice(
        lit([" ", " ", ". ", ", ", "\n"]), row_seed, lit("stop")
    )
    first_prefix = concat(head, lit(" "), first["cue"])
    second_prefix = concat(
        first_prefix, first["value"], first["unit"], separator, second["cue"]
    )

    def build_span(prefix: Column, inserted: Column) -> Column:
        begin = length(prefix).cast("long")
        end = begin + length(inserted["value"])
        return struct(
            begin.alias("begin"), end.alias("end"), inserted["kind"].alias("kind")
        )

    text = concat(second_prefix, second["value"], second["unit"], terminator, tail)
    spans = F.filter(
        array(build_span(first_prefix, first), build_span(second_prefix, second)),
        lambda s: s["kind"].isNotNull(),
    )
    return snippets.select(text.alias("text"), spans.alias("spans"))
