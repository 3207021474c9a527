"""Synthetic training data for the default model. All names, numbers and secrets are fake.

Templates annotate an entity as ``«kind:value»``. ``#`` is a random digit, ``{field}`` is
filled by :func:`_fields`, and ``(a¦b)`` picks one alternative. Templates without an annotation are
hard negatives that the model must not flag.
"""

import re
import string
from collections.abc import Callable
from random import Random

from changeflow.llm.pii.crf import Example
from changeflow.llm.pii.patterns import Span, is_card
from changeflow.llm.pii.segments import CONTEXT_KEYWORDS, ENTITY_KEYWORDS

# Placeholders for literal characters that are reserved in the template syntax.
_LITERALS = str.maketrans("⟨⟩♯", "()#")
_ENTITY_TEMPLATES = [
    "«email:{mailbox}@{word}(#¦)(.{word}¦).({domain}¦{word})»",
    "«email:{mailbox} (at¦[at]¦@) {word} (dot¦[dot]) {domain}»",
    "«ip:{byte}.{byte}.{byte}.{byte}»",
    "«ip:{hex4}:{hex4}:{hex4}:({hex4}:{hex4}:{hex4}¦):{hex4}:{hex4}»",
    "«card:{card}»",
    "«phone:+(#¦##) ⟨###⟩ ###-####»",
    "«phone:+(#¦##)( ### ### ####¦-###-###-####¦ ## #### ####¦##########¦ # ## ## ## ##)»",
    "({phone}(:¦) ¦¦)«phone:(⟨###⟩ ###-####¦###-###-####¦###.###.####)»",
    "{phone}(:¦) «phone:(### ### ####¦0## #### ####¦###-####¦##########)»",
    "({word}_¦¦){secret}(=¦ = ¦: ¦ is ¦ )«secret:{key}»",
    '({word}_¦¦){secret}( = ¦=¦: ¦": )"«secret:{key}»"',
    "{secret}( = ¦=)'«secret:{key}»'",
    "{secret}(=¦: )«secret:{Word}(#¦##¦####¦-{word}#¦_{word}##)»",
    "«secret:(AKIA¦ASIA){key_id}»",
    "«secret:{key prefix}(_¦-){long_key}»",
    "({id}(:¦) ¦)«national_id:###-##-####»",
    "{id}(:¦ is¦) «national_id:(#########¦{LETTER}########)»",
    "«iban:{LETTER}{LETTER}##( #### #### #### #### ##¦##################¦ #### #### ####)»",
    "{birth}(:¦ on¦) «birth_date:(19##-0#-1#¦1#/0#/19##¦1# {Month} 19##¦{Month} #, 19##)»",
    "{Title}(.¦) «name:{Word}( {Word}¦)»",
    "{name}(:¦ is) «name:{Word} {Word}»",
    "«address:(#¦##¦###¦####) {Word}( {Word}¦) {Street}»",
]
_HARD_NEGATIVE_TEMPLATES = [
    "({version}¦{Word}) (#.#¦#.##.#¦#¦v#.#.#)",
    "{Word} ⟨c⟩ 20##(-20##¦)(,¦) {Word} {Word}",
    "(#¦##¦###¦####¦#####¦#######¦#########¦##########¦########################)",
    "{number} {number} {number} {number}( {number} {number}¦)",
    "{number} | {number} | {word} | {number}",
    "{word} {number} {word} {number} {Word} {number}",
    "{not_card}",
    "{not_card} {not_card}",
    "(#,###.##¦$##.##¦##%¦##:##:##¦#-#¦###-###¦##.###¦#.#.#)",
    "(20##-0#-1#¦1#/0#/20##¦1# {Month} 20##)",
    "({byte}.9##.{byte}.{byte}¦3##.{byte}.{byte}.{byte}¦{byte}.{byte}.{byte}.7##)",
    "({version} ¦{word}=¦){key}",
    "{word}(#¦##¦###¦***¦@@@¦$$$¦%%%) {word}(@@@¦♯♯♯¦&&&¦!!!) {word}(@@@¦♯♯♯¦)",
    "{cue}(.¦,¦¦¦ is) {word} {word}",
    "({secret}¦{name}¦{birth}¦{phone}). {Word} {word}",
    "{word} (at¦dot¦{street}¦{month}¦{domain}) {word}",
    "{Word} {Word}( {Word}¦)",
    "(@{word}¦{word}.{domain}¦{LETTER}{LETTER}##¦isbn 978-#-###-#####-#)",
]


def _fields(rng: Random) -> dict[str, Callable[[], str]]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_word() -> str:
        return random_string(string.ascii_lowercase, 2, 9)

    def random_card(valid: bool) -> str:
        prefix = random_string(string.digits, *rng.choice([(15, 15), (15, 15), (11, 18)]))
        number = next(prefix + digit for digit in string.digits if is_card(prefix + digit) == valid)
        separator = rng.choice(["", "", " ", "-"]) if len(number) == 16 else ""
        return separator.join(re.findall(".{1,4}", number))

    def random_key(min_length: int) -> str:
        alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
        key = random_string(alphabet, min_length, 44) + random_string(string.digits, 1, 1) + random_string("abcdef", 1, 1)
        return rng.choice([key, key, key.upper()])

    generators = {
        name: lambda words=words: rng.choice(words) for name, words in (CONTEXT_KEYWORDS | ENTITY_KEYWORDS).items()
    }
    generators["word"] = random_word
    for name in ("word", "title", "month", "street"):
        generators[name.title()] = lambda generate=generators[name]: generate().title()
    return generators | {
        "WORD": lambda: random_word().upper(),
        "cue": lambda: generators[rng.choice(list(CONTEXT_KEYWORDS))](),
        "mailbox": lambda: random_word() + rng.choice(["", "##", ".##", f".{random_word()}", f"_{random_word()}"]),
        "byte": lambda: str(rng.randrange(rng.choice([10, 256, 256, 256]))),
        "number": lambda: random_string(string.digits, 1, 7),
        "hex4": lambda: random_string(string.hexdigits[:16], 3, 4),
        "card": lambda: random_card(True),
        "not_card": lambda: random_card(False),
        "key": lambda: random_key(6),
        "long_key": lambda: random_key(24),
        "key_id": lambda: random_string(string.ascii_uppercase + string.digits, 16, 16),
        "LETTER": lambda: rng.choice(string.ascii_uppercase),
    }


def generate_examples(count: int = 6000, seed: int = 0) -> list[Example]:
    """Generate ``(line, spans)`` examples that mix random words, entities and hard negatives."""
    rng = Random(seed)
    generators = _fields(rng)
    filler = [
        "{word}", "{word}", "{word}", "{word},", "{word}.", "{Word}", "{WORD}", "{is}", "{at}", "|"
    ]

    def generate_example() -> Example:
        parts = rng.choices(filler, k=rng.randint(0, 2))
        for _ in range(rng.randint(1, 2)):
            template = rng.choice(rng.choice([_ENTITY_TEMPLATES, _HARD_NEGATIVE_TEMPLATES]))
            parts += template + "(¦¦¦¦.¦,¦!!)", *rng.choices(filler, k=rng.randint(0, 2))
        text = re.sub(r"\(([^()]*)\)", lambda m: rng.choice(m[1].split("¦")), " ".join(parts))
        text = re.sub(r"\{(.*?)\}", lambda m: generators[m[1]](), text)
        text = re.sub("#", lambda _: rng.choice(string.digits), text)
        return _parse_annotations(text.translate(_LITERALS))

    return [generate_example() for _ in range(count)]


def _parse_annotations(annotated: str) -> Example:
    text, spans = "", []
    for prefix, kind, value in re.findall("([^«]*)(?:«(.*?):(.*?)»)?", annotated):
        text += prefix + value
        if kind:
            spans.append(Span(kind, len(text) - len(value), len(text)))
    return text, spans
