"""Generate training examples for PII detection without manual labeling.

Synthetic entities and hard negatives are inserted into a bounded sample of corpus excerpts. All
names, numbers and addresses are randomly generated and do not come from real people.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from tallyframe.columns import ColumnOrName
from tallyframe.llm.corpus import to_valid_utf8
from tallyframe.llm.span_features import ANCHOR, luhn_sum

Example = tuple[str, list[tuple[str, int, int]]]

EXCERPT_CHARS = 120

# Pipe-delimited templates. Placeholders: # digit, % number up to 255, ^ number above 255,
# & hex digit, ~ word, * capitalized word, ! uppercase letter, ? valid Luhn check digit,
# ` invalid Luhn check digit.
FORMATS = {
    "email": """~@~.com|~.~@~.org|~##@~.~.net|~.##@~#.~.com|~_~@~-~.de|~+~@~.co.uk
        |~ [at] ~ [dot] com|~.~ [at] ~.org|~(at)~(dot)net|~ (at) ~ (dot) com|~[at]~.com
        |~.~ [at] ~ [dot] org|~.~ (at) ~ (dot) net""",
    "ip": "%.%.%.%|%.%.%.%|10.#.%.%|2001:db8:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&|fe80::&&&&:&&&&:&&&&",
    "card": """4##############?|5### #### #### ###?|4###-####-####-###?|37############?
        |34## ###### ####?""",
    "phone": """+1 (###) ###-####|+## ## #### ####|+## ### #######|+###########|(###) ###-####
        |###-###-####|###.###.####|0## #### ####|0# ## ## ## ##|+1-###-###-####""",
    "ssn": "###-##-####",
    "iban": "DE## #### #### #### #### ##|GB## !!!! #### #### #### ##|ES## #### #### #### #### ####",
    "address": "### * Street|## * Road|#### * Avenue|# * * Lane|### * St|## * Drive|### * Ave",
    "birth": "##/##/19##|19##-##-##|##.##.19##|## * 19##",
    "name": "* *|* *|*|* !. *",
    None: """version #.#|Version #.#.|version #.|v#.##.#|#.#.##|^.^.%.%|%.%.^.%|%.%.%.%.%|#.#|#.#.
        |#|##|###|####|19##|#####|########|$##.##|#,###,###|##:##|20##-##-##|##/##/20##|## * 20##
        |on ##/##/19##|since 19##-##-##|in ##.##.19##|from ## * 19##|pages ###-###|19##-20##
        |order ###############`|#### #### #### ###`|ISBN 978-#-###-#####-#|!! !!-!! #.#.|* #.#
        |token = "&&&&&&&&&&&&&&&&&&&&&&&&&&&&&&&&"|!!!!#!!##!!!#!!!|@~|~ @ ~|# ## ### ## #
        |## * *|### ~ ~|* ##|~#|(###)|+##|#.### #.### #.###""",
}
# Prefixes that may precede an entity. Birth dates and names are identifiable only by these.
CONTEXT_PREFIXES = {
    "email": ["", "", "email: ", "write to ", "contact "],
    "ip": ["", "", "IP ", "host ", "from "],
    "card": ["", "", "card ", "card number: ", "Visa "],
    "phone": ["", "", "call ", "phone: ", "Tel. "],
    "ssn": ["", "SSN ", "SSN: ", "social security number "],
    "iban": ["", "IBAN ", "IBAN: ", "account "],
    "address": ["", "lives at ", "address: ", "at "],
    "birth": ["born ", "born on ", "DOB: ", "date of birth: ", "birthday "],
    "name": [
        "Mr. ",
        "Mrs. ",
        "Ms ",
        "Dr. ",
        "Prof. ",
        "Dear ",
        "my name is ",
        "Name: ",
    ],
    None: [""],
}
FILLER = "we will send it to the office and then see what they have for us".split()
ENDINGS = ["", "", "", "", ".", ",", ";", ")", "!!", " |", "***", "\n", ".\n"]


def sample_excerpts(docs: DataFrame, text: ColumnOrName, max_rows: int) -> list[str]:
    """Sample up to `max_rows` distinct texts by hash and return a short excerpt from each.

    A hash filter runs before the limit, so tasks emit only about `max_rows` rows in total.
    """
    text = to_valid_utf8(text)
    bucket = pmod(xxhash64(text), lit(max(docs.count(), 1)))
    start = pmod(F.hash(text), greatest(length(text) - EXCERPT_CHARS, lit(1))) + 1
    excerpts = docs.filter(bucket < max_rows).select(
        substring(text, start, EXCERPT_CHARS).alias("text")
    )
    sampled = excerpts.distinct().orderBy(xxhash64("text")).limit(max_rows)
    return [excerpt for (excerpt,) in sampled.collect()]


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` short texts, each labeled with the spans of its synthetic entities."""
    rng = random.Random(seed)
    # Skip excerpts with an anchor: they might contain real entities, which would be unlabeled.
    contexts = [
        excerpt.split() for excerpt in excerpts if not re.search(ANCHOR, excerpt)
    ]
    kinds = [*FORMATS, *[None] * 5]
    examples = []
    for _ in range(count):
        use_corpus = contexts and rng.random() < 0.8
        words = rng.choice(contexts) if use_corpus else rng.sample(FILLER, 9)
        text = "".join(f"{word} " for word in words[: rng.randint(0, 4)])
        spans = []
        for kind in rng.choices(kinds, k=rng.choice([1, 1, 1, 2])):
            text += rng.choice(CONTEXT_PREFIXES[kind])
            value = _fill_template(rng.choice(FORMATS[kind].split("|")).strip(), rng)
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += f"{value}{rng.choice(ENDINGS)} "
        examples.append((text + " ".join(words[4 : rng.randint(4, 8)]), spans))
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))

    def luhn_check_digit() -> int:
        return -luhn_sum(re.sub(r"\D", "", text) + "0") % 10

    generators = {
        "#": lambda: rng.randrange(10),
        "%": lambda: rng.randrange(rng.choice([10, 100, 256, 256])),
        "^": lambda: rng.randrange(256, 1000),
        "&": lambda: f"{rng.randrange(16):x}",
        "~": random_word,
        "*": lambda: random_word().title(),
        "!": lambda: rng.choice(string.ascii_uppercase),
        "?": luhn_check_digit,
        "`": lambda: (luhn_check_digit() + rng.randrange(1, 10)) % 10,
    }
    text = ""
    for symbol in template:
        text += str(generators[symbol]()) if symbol in generators else symbol
    return text
