"""Synthetic training data for the default PII tagger. All names, numbers and keys are randomly generated.

Each entity appears once with a context cue and is then repeated without one, mixed with non-PII capitalised words,
dates, amounts and hashes. This trains the CRF on both the cues and how much weight to give a repeated token.
"""

import random
import string

from termloom.llm.skip_chain import Span

# Context templates for each entity kind, in English, German, French and Spanish.
PII_TEMPLATES = {
    "name": [
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Mr {}",
        "Mrs {}",
        "Ms {}",
        "Dr {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "signed by {}",
        "patient {}",
        "Regards,\n{}",
        "Sincerely,\n{}",
        "Herr {}",
        "Frau {}",
        "Monsieur {}",
        "Madame {}",
        "Señor {}",
        "Señora {}",
    ],
    "telephone": [
        "call {}",
        "call me at {}",
        "phone {}",
        "Phone: {}",
        "Tel: {}",
        "Tel. {}",
        "Fax: {}",
        "mobile {}",
        "Telefon: {}",
        "téléphone {}",
        "teléfono {}",
    ],
    "account": [
        "SSN {}",
        "SSN: {}",
        "social security number {}",
        "account number {}",
        "passport {}",
        "passport number {}",
        "IBAN {}",
        "IBAN: {}",
    ],
    "secret": [
        'token = "{}"',
        'api_key = "{}"',
        'secret = "{}"',
        'password = "{}"',
        "password: {}",
        "password is {}",
        "token: {}",
        "token={}",
        "api_key={}",
        "Bearer {}",
    ],
}
# Context templates for negative examples: values that look like PII but are not.
NON_PII_TEMPLATES = {
    "name": [
        "in {}",
        "from {}",
        "the {}",
        "of {}",
        "and {}",
        "on {}",
        "{}",
        "{}",
        "{}",
    ],
    "number": [
        "order {}",
        "in {}",
        "page {}",
        "ISBN {}",
        "version {}",
        "{}",
        "{}",
        "{}",
    ],
    "hash": ["commit {}", "checksum {}", "sha256: {}", "{}"],
}
# Common given names, which identify a name without a context cue.
GIVEN_NAMES = """Ahmed Alice Ana Anna Barbara Bob Carlos Carmen Charles Daniel David Elena Elizabeth Emily Emma Fatima
    Hans James Jane Jean Jennifer John José Joseph Juan Julia Laura Linda Luis Maria Marie Mary Michael Mohammed
    Olivia Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas William""".split()
FUNCTION_WORDS = "the of and to in a is that for it with as was on by der die und de la le el que en".split()
# Well-known access key prefixes from several providers.
KEY_PREFIXES = ["AKIA", "ghp_", "sk-", "xoxb-"]
# Format masks, where # is a digit and ? is an uppercase letter.
NUMBER_FORMATS = {
    "telephone": [
        "###-###-####",
        "(###) ###-####",
        "###.###.####",
        "### ### ####",
        "###-####",
        "0#########",
    ],
    "account": [
        "###-##-####",
        "#########",
        "########",
        "?########",
        "??####################",
    ],
    "number": [
        "#",
        "##",
        "###",
        "19##",
        "20##",
        "#####",
        "######",
        "########",
        "#########",
        "##########",
        "################",
        "20##-0#-1#",
        "19##-20##",
        "#.#.#",
        "###.##",
        "###.###.###.###",
        "### ###",
        "?#",
        "??-####",
        "???",
    ],
}


def generate_synthetic_examples(
    count: int = 800, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `count` texts with their PII spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    mentions: list[tuple[str, str, str | None]] = []
    for kind in rng.choices(list(PII_TEMPLATES), [5, 2, 2, 3], k=rng.randint(0, 7)):
        value = _random_value(rng, kind)
        needs_cue = not (
            value.startswith(tuple(KEY_PREFIXES)) or value.split()[0] in GIVEN_NAMES
        )
        mentions.append(
            (
                (
                    rng.choice(PII_TEMPLATES[kind])
                    if needs_cue or rng.random() < 0.3
                    else "{}"
                ),
                value,
                kind,
            )
        )
        for _ in range(rng.choice([0, 0, 1, 2, 4] if kind == "name" else [0, 0, 0, 1])):
            variant = (
                rng.choice([value, value.split()[-1], value.split()[-1].upper()])
                if kind == "name"
                else value
            )
            mentions.append((rng.choice(NON_PII_TEMPLATES["name"]), variant, kind))
    for kind in rng.choices(list(NON_PII_TEMPLATES), [5, 5, 1], k=rng.randint(3, 7)):
        value = (
            " ".join(_random_word(rng).title() for _ in range(rng.randint(1, 2)))
            if kind == "name"
            else _random_value(rng, kind)
        )
        mentions += [
            (rng.choice(NON_PII_TEMPLATES[kind]), value, None)
            for _ in range(rng.choice([1, 1, 1, 3]))
        ]
    rng.shuffle(mentions)

    text, spans = "", []
    for template, value, kind in mentions:
        prefix, suffix = template.split("{}")
        text += _random_filler(rng, rng.choice([0, 2, 3, 4])).capitalize() + prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            f"{value}{suffix} {_random_filler(rng, rng.randint(0, 3))}".rstrip()
            + rng.choice([". ", ". ", ".\n", "! "])
        )
    return text, spans


def _random_value(rng: random.Random, kind: str) -> str:
    if kind in NUMBER_FORMATS:
        charsets = {"#": string.digits, "?": string.ascii_uppercase}
        return "".join(
            rng.choice(charsets.get(char, char))
            for char in rng.choice(NUMBER_FORMATS[kind])
        )
    if kind == "name":
        given_names = rng.choice(
            [
                [],
                [_random_word(rng).title()],
                [rng.choice(GIVEN_NAMES)],
                [rng.choice(GIVEN_NAMES)],
            ]
        )
        return " ".join([*given_names, _random_word(rng).title()])
    digest = rng.randbytes(rng.choice([16, 20])).hex()
    if kind == "hash":
        return digest
    return rng.choice(
        [
            digest,
            rng.choice(KEY_PREFIXES) + digest.upper(),
            f"{_random_word(rng)}{rng.randint(1, 999)}",
        ]
    )


def _random_filler(rng: random.Random, n_words: int) -> str:
    return "".join(
        f"{rng.choice(FUNCTION_WORDS) if rng.random() < 0.4 else _random_word(rng)} "
        for _ in range(n_words)
    )


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
