"""Replacing personal data and secrets by surrogates of the same kind.

Every detected value gets a made-up one that depends on a secret key and the
value alone, so that it stays the same person, card or address throughout the
corpus. It keeps what the text around it relies on: length, separators and
letter case, the gender and script of a name, the check digits of a card or
bank account. Once a text has named a person, a bare surname or given name
further on gets the same surrogate.
Different values keep different surrogates: values that would share one, or
get one that the corpus really contains, draw again until none is left.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personflow.llm.support import join_small, packed, saved, whole_text

EMAIL = re.compile(r"(?<![\w.+%-])[\w+%-][\w.+%-]*@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
NUMBERS = {
    "iban": re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "card": re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"),
    "ipv6": re.compile(
        r"(?<![\w:.])(?i:(?:[\da-f]{1,4}:){7}[\da-f]{1,4}|[23f][\da-f]{3}(?::[\da-f]{1,4}){0,6}::(?:[\da-f]{1,4}(?::[\da-f]{1,4}){0,5})?)(?![\w:])"
    ),
    "national_id": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "phone": re.compile(
        r"(?<![\w+(.-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
        r"|\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?![\w-])"
        # As written within France, Germany and Spain; not parts of longer numbers, amounts or book numbers.
        r"|(?<![\w+(.,/-])(?<!\d )(?<![€$£])(?<![€$£] )(?<!ISBN )(?<!ISBN: )(?:0[1-9](?:([ .-]?)\d{2})(?:\1\d{2}){3}"
        r"|(?=\(?\d(?:[ ()/-]{0,3}\d){7,11}(?!\d))(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))\d{2,8}(?:[ -]\d{1,5}){0,4}"
        r"|0[1-9]\d{8,10}"
        r"|[6-9]\d{2}([ .-]?)\d{3}\2\d{3}|[6-9]\d{2}([ .-]?)\d{2}\3\d{2}\3\d{2}|[89]\d([ .-])\d{3}\4\d{2}\4\d{2})"
        r"(?![\w-]|[ .,/]\d| ?(?:[€$£%]|EUR\b|USD\b|[Ee]uros?\b))"
    ),
}
SECRET = re.compile(
    r"(?i:\b(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key)[\"']?\s*[:=]\s*[\"']?)"
    r"(?=[^\s\"',;]*[^\W_])([^\s\"',;]{8,})"  # not one masked as ********
    r"|(?<!\w)((?:AKIA|ghp_|xox[abp]-|sk-)[\w-]{16,}|(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,})(?!\w)"
)
# One of these is in every text with a secret; a digit is in every long hexadecimal one.
SECRET_SIGNS = (*"0123456789", "=", ":", "AKIA", "ghp_", "xox", "sk-")

# Forms of address and common given names, by the gender that they tell.
TITLES = {
    "f": "Mrs Ms Miss Madam Frau Madame Mme Mademoiselle Mlle Señora Sra Señorita Srta Doña Г-жа Госпожа".split(),
    "m": "Mr Mister Sir Herr Herrn Monsieur Señor Sr Don Г-н Господин".split(),
    "x": "Dr Prof Professor Doktor Docteur Doctor Доктор Профессор".split(),
}
GIVEN_NAMES = {
    "f": "Mary Patricia Jennifer Linda Elizabeth Susan Sarah Emma Olivia Anna Maria María Laura Julia Sophie Claire "
    "Camille Marie Carmen Lucía Sabine Petra Katharina Анна Мария Елена Ольга".split(),
    "m": "James John Robert Michael William David Thomas Peter Paul Daniel Hans Klaus Jürgen Stefan Pierre Jean Luc "
    "Antoine José Carlos Javier Miguel Иван Сергей Дмитрий Алексей".split(),
}
GENDER = {name: gender for names in (TITLES, GIVEN_NAMES) for gender, words in names.items() for name in words}
# A capitalised word, with inner hyphens and apostrophes but without a possessive ending.
_CAPITAL = r"[A-ZÀ-ÖØ-ÞА-ЯЁ](?:\w|['’-](?![sS]\b)(?=\w))+"
NAME = re.compile(rf"({_CAPITAL})(?: ({_CAPITAL}))?")
MENTION = re.compile(rf"(?<!\w){_CAPITAL}")
BEFORE_CAPITAL = re.compile(r"([A-ZÀ-ÖØ-ÞА-ЯЁ][\w'’-]*)\.? (?=[A-ZÀ-ÖØ-ÞА-ЯЁ])")
# People who are introduced, and whose birth or age is told, whatever their names are.
INTRODUCED = re.compile(
    r"\b(?:[Mm]y name(?: is|['’]s)|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es) "
    rf"({_CAPITAL})(?: ({_CAPITAL}))?"
)
DESCRIBED = re.compile(
    rf"(?<!\w)({_CAPITAL}) ({_CAPITAL})"
    r"(?= was born\b| wurde (?:[^!?\n]{1,60} )?geboren\b| est née?\b| nació\b"
    r"|, aged \d|, \d{1,3} (?:years old|Jahre alt|ans|años)\b)"
)
# One of these is in every text that the pattern fits.
PEOPLE_SIGNS = {
    INTRODUCED: ("name is ", "name's ", "name’s ", "heiße ", "Name ist ", "appelle ", "nom est ", "e llamo ", "nombre es "),
    DESCRIBED: (" was born", "geboren", " est né", " nació", ", aged ", " years old", " Jahre alt", " ans", " años"),
}
# "Ich heiße Sie willkommen" names nobody.
NOBODY = frozenset("Sie Euch Dich Ihnen Programm".split())
# "Eine Frau" is any woman, and "Paul Street" a place.
ANYONE = re.compile(r"\b[Kk]?[Ee]ine?[nrm]? $")
PLACES = frozenset("Street Road Avenue Lane Square Park Bridge Church Station Airport University Straße Platz Allee Rue Calle Plaza".split())
TITLE_WORDS = frozenset(word for words in TITLES.values() for word in words)

# Syllables and endings of made-up names, by script.
SYLLABLES = {
    "LATIN": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va ve".split(),
    "CYRILLIC": "ба бе бо да де до га го ка ко ла ле ло ма ме мо на не но па пе ра ре ро са се со та то ва ве".split(),
}
ENDINGS = {
    "LATIN": {"f": ["lia", "na", "rina", "tta"], "m": ["rik", "ldo", "mund", "ton"], "x": ["ren", "lin"], "surname": ["ner", "vitz", "mont", "well", "dorf"]},
    "CYRILLIC": {"f": ["лия", "на", "рина"], "m": ["рик", "слав", "мир"], "x": ["рен"], "surname": ["нко", "вич", "дзе"]},
}


def _people(text: str) -> dict[str, str]:
    """The names after a form of address, common given names with a surname,
    and the names of people who are introduced or described; each with its
    kind, which tells the gender of a given name."""
    people: dict[str, str] = {}
    told: dict[int, str] = {}  # gender by an earlier title, as in "Frau Dr.", at the place of the next
    for match in BEFORE_CAPITAL.finditer(text):
        word = match[1] if match[1] in GENDER else match[1].title()
        name = NAME.match(text, match.end())
        if word not in GENDER or name is None or (match.start() and text[match.start() - 1].isalnum()):
            continue
        if (name[2] or name[1]) in PLACES or name[1] in PLACES or ANYONE.search(text, max(match.start() - 8, 0), match.start()):
            continue
        gender = told.get(match.start(), GENDER[word])
        if name[1].title() in TITLE_WORDS:
            told[match.end()] = gender
            continue
        if word not in TITLE_WORDS:
            named = [(match[1], f"given {gender}"), (name[1], "surname")]
        elif name[2]:
            named = [(name[1], f"given {GENDER.get(name[1].title(), gender)}"), (name[2], "surname")]
        else:
            named = [(name[1], "surname")]
        for who, kind in named:
            if people.get(who, "given x") == "given x":
                people[who] = kind
    likely = [pattern for pattern, signs in PEOPLE_SIGNS.items() if any(sign in text for sign in signs)]
    for match in (match for pattern in likely for match in pattern.finditer(text)):
        given, surname = match.groups()
        if NOBODY.isdisjoint((given, surname)) and PLACES.isdisjoint((given, surname)) and given.title() not in TITLE_WORDS:
            people.setdefault(given, f"given {GENDER.get(given.title(), 'x')}")
            if surname:
                people.setdefault(surname, "surname")
    return people


def _names(text: str) -> list[tuple[int, int, str]]:
    """Every mention of the people whom a text names."""
    people = _people(text)
    return [(*m.span(), people[m[0]]) for m in MENTION.finditer(text) if m[0] in people] if people else []


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every piece of personal data, in text order.
    Where two overlap, the first kind looked for counts."""
    found: list[tuple[int, int, str]] = []
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text)]
    if any(sign in text for sign in SECRET_SIGNS):
        found += [(*m.span(m.lastindex), "secret") for m in SECRET.finditer(text)]
    if any(digit in text for digit in "0123456789"):
        for kind, pattern in NUMBERS.items():
            found += [(*m.span(), kind) for m in pattern.finditer(text)]
    found += _names(text)
    kept: list[tuple[int, int, str]] = []
    for entity in found:
        at = bisect(kept, entity)
        if (not at or kept[at - 1][1] <= entity[0]) and (at == len(kept) or entity[1] <= kept[at][0]):
            kept.insert(at, entity)
    return kept


def identity(kind: str, value: str) -> str:
    """What stays the same however a value is written."""
    if kind in ("card", "phone", "national_id"):
        return re.sub(r"\D", "", value)
    if kind == "iban":
        return value.replace(" ", "")
    return value if kind == "secret" else unicodedata.normalize("NFC", value).lower()


def _luhn_sum(digits: str) -> int:
    doubled = (int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def _iban_remainder(iban: str) -> int:
    """1 for a valid account number: letters count as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def surrogate(key: bytes, kind: str, who: str, attempt: int = 0) -> str:
    """The ``attempt``-th made-up identity for an identity."""
    draw = hashlib.shake_256(b"\0".join([key, kind.encode(), who.encode("utf-8", "surrogatepass"), b"%d" % attempt]))
    numbers = draw.digest(2 * len(who) + 32)

    def number(i: int, below: int) -> int:
        return int.from_bytes(numbers[2 * i : 2 * i + 2]) % below

    if kind == "ip":
        return ".".join(str(1 + number(i, 254)) for i in range(4))
    if kind == "ipv6":
        return ":".join(f"{number(i, 0xFFFF) + 1:x}" for i in range(8))
    if kind == "surname" or kind.startswith("given"):
        script = "CYRILLIC" if "CYRILLIC" in unicodedata.name(who[0], "") else "LATIN"
        ending = ENDINGS[script][kind.split()[-1]]
        # Later attempts have more syllables to choose from.
        parts = [SYLLABLES[script][number(i, len(SYLLABLES[script]))] for i in range(2 + min(attempt, 12))]
        return "".join(parts) + ending[number(15, len(ending))]

    def like(i: int, char: str) -> str:
        if char.isdigit():
            return str(number(i, 10))
        if kind == "secret" and char in "abcdef":
            return "abcdef"[number(i, 6)]
        if char.isalpha():
            letter = "abcdefghijklmnopqrstuvwxyz"[number(i, 26)]
            return letter.upper() if char.isupper() else letter
        return char

    if kind == "email":
        name = who.partition("@")[0]
        extra = f".{attempt}" if attempt > 3 else ""
        made = "".join(like(i, c) for i, c in enumerate(name))
        return f"{made}{extra}@{'abcdefghijklmnopqrstuvwxyz'[number(len(name), 26)]}mail.example.{('com', 'net', 'org')[number(len(name) + 1, 3)]}"
    fixed = {"card": 1, "phone": 1, "iban": 2}.get(kind, 0)  # issuer, country
    made = who[:fixed] + "".join(like(i, c) for i, c in enumerate(who[fixed:]))
    if kind == "secret":
        # Later attempts are longer, so that one is always free.
        made += "".join("abcdefghijklmnopqrstuvwxyz"[number(len(who) + i, 26)] for i in range(min(attempt, 15)))
    if kind == "card" and _luhn_sum(who) == 0:
        made = made[:-1] + str(-_luhn_sum(made[:-1] + "0") % 10)
    if kind == "iban" and _iban_remainder(who) == 1:
        made = f"{made[:2]}{98 - _iban_remainder(made[:2] + '00' + made[4:]):02d}{made[4:]}"
    return made


def written_like(value: str, made: str, kind: str) -> str:
    """A surrogate with the separators or letter case of the value."""
    if kind in ("card", "phone", "national_id", "iban"):
        signs = iter(made)
        return "".join(next(signs) if c.isalnum() else c for c in value)
    if kind == "surname" or kind.startswith("given"):
        return made.upper() if value.isupper() else made.title()
    return made


def replace_entities(key: bytes, text: str, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and how many values were replaced."""
    parts, at = [], 0
    entities = find_entities(text)
    for start, end, kind in entities:
        value = text[start:end]
        who = identity(kind, value)
        made = surrogate(key, kind, who, attempts.get((kind, who), 0))
        parts += [text[at:start], written_like(value, made, kind)]
        at = end
    return "".join([*parts, text[at:]]), len(entities)


def _redrawn(entities: DataFrame, key: bytes) -> DataFrame:
    """The identities that may not use their first surrogate, with the
    ``attempt`` that gives each its own. ``entities`` has different pairs of
    ``kind`` and ``who``."""

    @F.udf("string")
    def made(kind, who, attempt):
        return surrogate(key, kind, who, attempt)

    real = entities.select("kind", F.col("who").alias("made"), F.lit(True).alias("real"))
    tried = entities.withColumn("attempt", F.lit(0))
    while True:
        tried = saved(tried.withColumn("made", made("kind", "who", "attempt")), "surrogates")
        holders = tried.groupBy("kind", "made").agg(F.min(F.struct("attempt", "who")).alias("holder"), F.count("*").alias("n"))
        taken = saved(
            holders.join(real, ["kind", "made"], "left").where("n > 1 OR real").select("kind", "made", "holder", "real"),
            "taken-surrogates",
        )
        if taken.isEmpty():
            return tried.where("attempt > 0").select("kind", "who", "attempt")
        again = F.coalesce(F.col("real") | (F.col("holder.who") != F.col("who")), F.lit(False))
        tried = tried.join(taken, ["kind", "made"], "left").select(
            "kind", "who", (F.col("attempt") + again.cast("int")).alias("attempt")
        )


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and their number in
    n_replaced, which replaces a column of that name.

    Null texts stay null with 0 replacements; texts without personal data
    stay as they are. An empty table gives an empty result."""

    @F.udf("array<struct<kind:string,who:string>>")
    def entities_of(text):
        return sorted({(kind, identity(kind, text[a:b])) for a, b, kind in find_entities(text)})

    @F.udf("struct<text:string,n:int>")
    def replaced(text, redrawn):
        return replace_entities(key, text, {(r["kind"], r["who"]): r["attempt"] for r in redrawn or []})

    text: Column = F.col(f"`{text_col}`")
    found = saved(
        docs.select(F.xxhash64(text).alias("of_text"), F.explode(entities_of(whole_text(text))).alias("e")).select(
            "of_text", "e.kind", "e.who"
        ),
        "personal-data",
    )
    redrawn = saved(_redrawn(found.select("kind", "who").distinct(), key), "redrawn-surrogates")
    # Which texts hold an identity that was drawn again: a list per text.
    same = (F.col("kind") == F.col("of_kind")) & (F.col("who") == F.col("of_who"))
    held = join_small(found, redrawn.toDF("of_kind", "of_who", "attempt"), same)
    notes = saved(held.groupBy("of_text").agg(F.collect_set(F.struct("kind", "who", "attempt")).alias("redrawn")), "redrawn-texts")
    rows = docs.select(packed(docs).alias("doc"), F.xxhash64(text).alias("key"), whole_text(text).alias("whole"))
    made = join_small(rows, notes, F.col("key") == F.col("of_text"), "left").select(
        "doc", replaced("whole", "redrawn").alias("new")
    )
    own = [
        F.when(F.col("doc")[name].isNotNull(), F.col("new.text")).alias(name) if name == text_col else F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() != "n_replaced"
    ]
    return made.select(*own, F.col("new.n").alias("n_replaced"))
