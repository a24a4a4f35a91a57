"""Synthetic passages with labelled PII for training the span model.

Real personal data must not be retained for training, so the examples are generated. They contain values of
each PII kind and hard negatives (similar-looking non-PII), each preceded by its typical cue words.
"""

import re
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from tillbook.llm.pii_patterns import Span

# Common given names, street types and month names.
WORD_LISTS = {
    "given": """
        Ahmed Alice Amelia Ana Andrea Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Chloe Christopher
        Daniel David Elena Elizabeth Emily Emma Fatima Francisco George Hannah Hans Helen Isabel Ivan James Jane
        Javier Jean Jennifer Jessica John Jonas José Joseph Juan Julia Karen Klaus Laura Linda Lucas Luis Manuel
        Maria María Marie Mary Matthew Michael Miguel Mohammed Monika Nicolas Oliver Olivia Patricia Paul Peter
        Pierre Priya Richard Robert Sarah Sofia Sophie Stefan Susan Thomas Ursula William Wolfgang""".split(),
    "street": "Avenue Boulevard Close Court Drive Lane Place Road Square Street Terrace Way".split(),
    "via": "Avenida Calle Chemin Plaza Rue".split(),
    "month": "January February March April May June July August September October November December".split(),
}

# Value templates and preceding cue words for each kind; an empty cue means the format alone identifies the value.
# In a template, 9 is a digit, % a hex digit, @ an uppercase letter, and {...} a listed word or a random string.
_DATE_TEMPLATES = "99/99/9999|9999-99-99|99.99.9999|99 {month} 9999|9 {month} 9999|{month} 99, 9999|{month} 9, 9999"
_ALPHANUMERIC_TEMPLATES = (
    "{word}9|{word}99|{word}999|{name}9|{name}99|{name}9999|{word}9{word}"
)
_EXAMPLE_SPECS = (
    (
        "person",
        "{given} {name}|{given} {name}|{given} {given} {name}|{given} @. {name}",
        "||||by|from|contact|Dear",
    ),
    (
        "person",
        "{name}|{name} {name}|{given}",
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Herr|Frau|Mme|Sra.|my name is",
    ),
    (
        "person",
        "{name}|{name} {name}|{given}",
        "my name is|My name is|her name is|his name is|their name is",
    ),
    (
        "address",
        "99 {name} {street}|9 {name} {street}|999 {name} {street}|9999 {name} {name} {street}",
        "||lives at",
    ),
    (
        "address",
        "99 {via} {name}|9 {via} {name} {name}|{via} {name} 99|{via} {name} 9",
        "||address:|adresse",
    ),
    (
        "birth_date",
        _DATE_TEMPLATES,
        "born on|born|date of birth:|DOB:|geboren am|né le|nacido el",
    ),
    (
        "id_number",
        "999-99-9999|@@ 99 99 99 @",
        "|SSN|SSN:|social security number|insurance number",
    ),
    (
        "id_number",
        "@99999999|999999999|@@9999999",
        "passport|passport number|passport no.|DNI|SSN",
    ),
    (
        "local_phone",
        "(999) 999-9999|999-999-9999|999.999.9999",
        "|||call|phone:|tel.|fax",
    ),
    (
        "local_phone",
        "99999 999999|999 9999 9999|99 99 99 99 99|999-9999|9999999999",
        "call|phone:|tel.|mobile",
    ),
    (
        "account",
        "@@99 9999 9999 9999 9999 99|@@99 @@@@ 9999 9999 9999 99|@@99999999999999999999",
        "|IBAN|IBAN:",
    ),
    (
        "account",
        "9999999999999999|9999999999999999|9999 9999 9999 9999|9999-9999-9999-9999",
        "|||card|card number",
    ),
    (
        "account",
        "99999999|9999999999|999999999999",
        "account|account number|account no.|Konto",
    ),
    (
        "secret",
        "{hex}|{key}",
        'token = "|api_key = "|secret: "|token=|password:|password =|key:|Bearer|secret',
    ),
    ("secret", "ghp_{key}9|sk-{key}9", '||||the key|use|token=|key = "'),
    (
        "secret",
        _ALPHANUMERIC_TEMPLATES,
        'password:|password =|password is|password = "|passwd:|pwd:|Passwort:',
    ),
    (
        "device",
        "%%:%%:%%:%%:%%:%%|9%%%:%%%:%%%%:%:%%%%:%%%%:%%%:%%%%",
        "|||MAC|address|host|from",
    ),
    (
        "device",
        "%%9%::%|9%%%:%%%::%%|9%%%:%%%::%%%%:%|9%%%:%%%:%%::%%%%:%%%:%%|%%9%::%%:%%%:%%%%:%",
        "|||host|from",
    ),
    (None, "99:99:99|9:99:99|99:99:99:99|9:9:9", "|||at|from|time"),
    (None, _ALPHANUMERIC_TEMPLATES, "||||the|is|in|use|model:|name ="),
    (None, "{hex}", "||commit|sha256|checksum:|revision|md5"),
    (None, _DATE_TEMPLATES, "|||on|since|published|updated on|am|le|el"),
    (
        None,
        "9999999999999999|999999999999|9999999999|999999999|99999999",
        "order|order number|tracking|invoice|ref",
    ),
    (
        None,
        "999999999999|9999999999|999999999|99999999|999-9999|@@9999999|9999999999999|999-9-99-999999-9",
        "||ISBN",
    ),
    (
        None,
        "9|99|999|9999|99999|9.9|9.9.9|9.99.999.9|99:99|999.99|9,999|9999-9999|@9|@@-999",
        "||||version|page|in",
    ),
    (
        None,
        "9 9 9|99 99 99 99|999 9999|9 99 999 9999|99 {name}|{name} 9.9|9999 {name} {name}|{month} 9999",
        "",
    ),
    (
        None,
        "{name}|{name} {name}|{name} {name} {name}|{name} {name} {name} {name} {name}",
        "|||the|in|by|from|is|of",
    ),
    (
        None,
        "{name}. {name}|{name}, {name}|@@@ {name} {name}|{name} {name}|{name} {street}|{via}|@ {name}",
        "||the|at",
    ),
)
# Abbreviated cue words, whose trailing full stop is not a sentence boundary.
ABBREVIATED_CUES = {
    word.lower() for *_, cues in _EXAMPLE_SPECS for word in re.findall(r"(\w+)\.", cues)
}
_PLACEHOLDER = re.compile(r"[9%@]|\{(\w+)\}")


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[1] or placeholder[0]:
            case "9":
                return rng.choice(digits)
            case "%":
                return rng.choice(digits + "abcdef")
            case "@":
                return rng.choice(ascii_uppercase)
            case "word":
                return _random_word(rng)
            case "name":
                return _random_word(rng).capitalize()
            case "hex":
                return rng.randbytes(rng.choice((12, 16, 20, 32))).hex()
            case "key":
                return "".join(
                    rng.choices(ascii_letters + digits * 3, k=rng.randint(20, 48))
                )
            case name:
                return rng.choice(WORD_LISTS[name])

    return _PLACEHOLDER.sub(fill_placeholder, template)


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))


def generate_synthetic_passages(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (text, PII spans) pairs, each with one or two PII values or hard negatives among random words."""
    rng = Random(seed)
    for _ in range(count):
        text = rng.choice(("", _random_word(rng) + " ", _random_word(rng) + ". "))
        spans = []
        for _ in range(rng.choice((1, 1, 2))):
            kind, templates, cues = rng.choice(_EXAMPLE_SPECS)
            cue = rng.choice(cues.split("|"))
            value = _fill_template(rng.choice(templates.split("|")), rng)
            # A value often follows a sentence's capitalised first word, which is not part of the span.
            prefix = cue or rng.choice(("", "", _random_word(rng).capitalize()))
            text += prefix + (
                " " if prefix and not prefix.endswith(('"', "n=")) else ""
            )
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            separator = rng.choice((" ", " ", ", ", ". ", "! "))
            # A number can appear between two sentences without a trailing full stop.
            starts_sentence = (
                separator in (". ", "! ") or value[-1].isdigit() and rng.random() < 0.25
            )
            next_word = (
                _random_word(rng).capitalize() if starts_sentence else _random_word(rng)
            )
            text += value + '"' * cue.endswith('"') + separator + next_word + " "
        yield text if rng.random() < 0.8 else text.rsplit(" ", 2)[0], spans
