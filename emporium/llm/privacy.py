"""Personal data replaced by surrogates of the same kind.

An entity found in a text gets a replacement that depends on a secret key and
the entity alone, so the same person or number has the same surrogate in all
documents. Numbers keep their format: their digits go through a keyed Feistel
network, which maps distinct numbers to distinct numbers. Given names move to
another name of the same gender and script (those that both genders bear to
another of that kind), surnames become invented ones in their script, and
addresses, hosts and secrets are drawn from a keyed hash.
Where a hash decides, all distinct entities of the corpus are checked for
collisions first, and the surrogates are made longer until none is left.

A name is found after a form of address or from a common given name on. Each
part of it is then replaced wherever it stands alone in the same text. Names
that never occur in either way stay, as do places called by a given name (San
Francisco Bay, Victoria Falls), names in other scripts than Latin
and Cyrillic, names in capitals only, postal addresses, dates of birth, and
national telephone numbers written without any separator.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import stored

#: Common given names of one gender and script each; a surrogate comes from the same line.
GIVEN_NAMES = [
    (
        "Abigail Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alison Amanda Amelia Amy Amélie Ana "
        "Angela Angelika Anita Anja Ann Anna Anne Annette Antonia Ashley Audrey Ava Barbara Beatrice Beatriz "
        "Bernadette Bettina Beverly Birgit Brenda Brigitte Carla Carmen Carol Carolina Caroline Carolyn "
        "Catherine Cecilia Chantal Charlotte Cheryl Chiara Chloé Christina Christine Cindy Claire Clara Claudia "
        "Cristina Cynthia Céline Daniela Danielle Deborah Debra Denise Diana Diane Donna Dorothy Edith Eleanor Elena "
        "Elisabeth Elizabeth Ellen Emily Emma Erika Esther Eva Evelyn Fatima Fernanda Fiona Frances Franziska "
        "Françoise Gabriela Gabriele Gisela Giulia Gloria Hannah Heather Heidi Heike Helen Helena Helga Hélène Ingrid "
        "Irene Isabel Isabella Isabelle Jacqueline Jane Janet Janice Jasmin Jennifer Jessica Joan Joanna "
        "Josephine Joyce Juana Judith Judy Julia Julie Juliette Karen Karin Katarzyna Katherine Kathleen Kathryn "
        "Katja Kimberly Laura Lauren Lena Leonie Linda Lisa Lucia Lucy Lucía Luisa Magdalena Manon Margaret "
        "Margarita Maria Marie Marilyn Marion Marta Martha Martina Martine Mary María Megan Melanie Melissa Mia "
        "Michelle Monica Monika Monique Mónica Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela "
        "Patricia Paula Petra Pilar Priya Rachel Raquel Rebecca Renate Rita Rosa Rosemary Ruth Sabine Samantha Sandra "
        "Sara Sarah Sharon Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stephanie Susan Susanne "
        "Sylvia Sylvie Tanja Teresa Theresa Ursula Valentina Valérie Vanessa Veronica Victoria Virginie Wendy Yolanda "
        "Yvonne Zoe Zoé"
    ).split(),
    (
        "Aaron Abdul Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alexander Alexandre Alfred "
        "Ali Andreas Andrew André Andrés Anthony Antoine Antonio Arthur Arturo Benjamin Bernard Bernd Bill Björn Bob "
        "Brandon Brian Bruce Bruno Carl Carlos Charles Christian Christoph Christopher Craig Daniel Dave David Dennis "
        "Diego Dieter Dietmar Dirk Donald Douglas Dylan Eduardo Edward Emmanuel Enrique Eric Erik Ernst Ethan Eugene "
        "Felix Fernando Florian Francesco Francis Francisco Frank Franz François Fred Frederick Friedrich Fritz "
        "Gabriel Gary Georg George Gerald Gerard Gerhard Giovanni Giuseppe Gonzalo Greg Gregory Guillaume Gérard "
        "Günter Hans Harold Harry Hassan Heinrich Heinz Helmut Henri Henry Herbert Hermann Horst Howard Hugo Ian "
        "Ibrahim Isaac Ivan Jack Jacob Jacques Jaime James Jan Jason Javier Jeff Jeffrey Jeremy Jerry Jesse Jim "
        "Joachim Joe Johann Johannes John Johnny Jonathan Jorge Joseph Joshua José João Juan Julien Justin Jürgen "
        "Karl Keith Kenneth Kevin Klaus Kurt Larry Lars Laurent Lawrence Leonard Louis Luca Lucas Luigi Luis Lukas "
        "Manfred Manuel Marc Marco Marcus Mario Mark Markus Martin Matthew Matthias Michael Michel Miguel Mike "
        "Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Noah Olaf Oliver Olivier Oscar Otto Pablo Pascal Patrick "
        "Paul Pedro Peter Philip Philippe Pierre Rafael Ralf Ralph Raymond Ricardo Richard Robert Roberto Roger "
        "Roland Ronald Roy Russell Ryan Samuel Scott Sean Sebastian Sergio Simon Stefan Stephen Steve Steven Stéphane "
        "Sven Theodore Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tony Uwe Victor Vincent Walter "
        "Werner William Wolfgang Xavier Yves Zachary Álvaro Ángel"
    ).split(),
    (
        "Александра Алина Алла Анастасия Ангелина Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Диана "
        "Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита "
        "Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара "
        "Татьяна Ульяна Юлия Яна"
    ).split(),
    (
        "Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий "
        "Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья "
        "Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан Святослав Семён Сергей "
        "Станислав Степан Тимур Фёдор Юрий Яков Ярослав"
    ).split(),
    # Both genders bear these, so that a surrogate fits any form of address.
    (
        "Alex Alexis Andrea Camille Casey Chris Claude Dominique Jamie Jean Jordan Kelly Kerry Kim Leslie Lynn Maxime Morgan "
        "Nikita Robin Sam Sasha Shannon Stacy Taylor Terry Tracy"
    ).split(),
]
#: Initials of one script each.
INITIALS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"]
#: Forms of address that a name follows; they stay, and with them the gender they tell.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sra"]
#: Words that make a place of the given name after or before them.
PLACE_BEFORE = "San Santa Santo São Saint St. Lake Mount Port Fort Cape".split()
PLACE_AFTER = (
    "Airport Avenue Bay Beach Boulevard City College County Creek Falls Harbour Harbor Hornets Hospital Island Islands "
    "Peninsula Railway River Road Square Station Street University Valley"
).split()
#: Syllables of invented surnames, by script; the hash's hex digits choose among them.
SYLLABLES = {
    "latin": "ba do fe gi ka lo ma ne pi ra so tu va we yo zi".split(),
    "cyrillic": "ба во га до за ки ла мо на по ра се ту фи ха че".split(),
}

#: A capitalised word, with hyphens and apostrophes inside but without a possessive s.
_NAME = r"\p{Lu}(?:[\p{L}-]|['’](?!s(?!\p{L})))*\p{Ll}"


def _one_of(words: set[str]) -> str:
    """A pattern for any of ``words`` that reads common beginnings once."""
    rest = {first: {w[1:] for w in words if w[:1] == first} for first in sorted({w[0] for w in words if w})}
    branches = "|".join(first + _one_of(ends) for first, ends in rest.items())
    return f"(?:{branches}){'?' if '' in words else ''}" if branches else ""


_GIVEN = _one_of({name for line in GIVEN_NAMES for name in line})
_NO_PLACE = rf"(?=\p{{Lu}})(?<!(?:{'|'.join(PLACE_BEFORE).replace('.', '[.]')}) )"
#: A given name, perhaps a double one, then more of them or initials, then a surname.
_PERSON = (
    rf"{_NO_PLACE}{_GIVEN}(?:-\p{{L}}+)?(?: {_GIVEN}(?!\p{{L}})| \p{{Lu}}\.)*"
    rf" (?!(?:{'|'.join(PLACE_AFTER)})(?!\p{{L}})){_NAME}"
)
#: Kinds of entities and their patterns; where two begin at one place, the first wins.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z_-]{20,})(?![\p{L}\p{N}])",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"
    r"|(?<!\d[.,/-])(?:\d{3}\.\d{3}\.\d{4}|\d{3} \d{3} \d{4}|0\d(?:[ .-]\d{2}){4}|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4}))(?!\d)",
    "account": r"(?:[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?|\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}|\d{3}-\d{2}-\d{4})(?!\d)",
    "name": rf"(?:(?:{'|'.join(TITLES)})\.? (?:{_NAME} )?{_NAME}|{_PERSON})(?!\p{{L}})",
}
_ENTITY = r"(?<![\p{L}\p{N}_])(?:" + "|".join(PATTERNS.values()) + ")"
#: A capitalised word, which may be part of a name found elsewhere in the text.
_WORD = rf"(?<![\p{{L}}\p{{N}}_]){_NAME.replace('-', '')}(?!\p{{L}})"
#: What tells a name from the other kinds, except for secrets and addresses with an @.
_NAME_ONLY = r"^\p{Lu}[\p{L} .'’-]*$"
#: Hex digits of a keyed hash that a first try uses; each further try adds two.
_FIRST_WIDTH = 6


def entities(text: Column | str) -> Column:
    """All entities of a text in order; null for null."""
    return F.regexp_extract_all(text, F.lit(_ENTITY), F.lit(0))


def surrogate(entity: Column, key: str, width: int = _FIRST_WIDTH) -> Column:
    """The replacement of an entity that ``entities`` found."""
    return (
        F.when(entity.contains("@"), _email(entity, key, width))
        .when(entity.rlike(rf"^{PATTERNS['secret']}$"), _secret(entity, key))
        .when(entity.rlike(rf"^{PATTERNS['ip']}$"), _address(entity, key))
        .when(entity.rlike(_NAME_ONLY), _name(entity, key, width))
        .otherwise(_number(entity, key))
    )


def _hash(value: Column, key: str, purpose: str) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}\0{purpose}\0"), value).cast("binary"), 256)


def _email(entity: Column, key: str, width: int) -> Column:
    """Letters, then the digits' places of the old address, at a reserved domain."""
    digest = _hash(F.lower(entity), key, "email")
    letters = F.translate(F.substring(digest, 1, 2 * width), "0123456789", "ghijklmnop")
    numbered = F.substring_index(entity, "@", 1).rlike(r"\d")
    digits = F.when(numbered, F.concat(F.lit("."), F.translate(F.substring(digest, 60, 2), "abcdef", "012345")))
    return F.concat(letters, F.coalesce(digits, F.lit("")), F.lit("@example.org"))


def _secret(entity: Column, key: str) -> Column:
    """Hex digits as many as the secret's, after a prefix that tells its kind."""
    prefix = F.regexp_extract(entity, r"^(AKIA|gh[a-z]_|sk-)", 1)
    digest = F.repeat(_hash(entity, key, "secret"), F.ceil(F.length(entity) / 64).cast("int"))
    drawn = F.concat(prefix, digest).substr(F.lit(1), F.length(entity))
    return F.when(F.upper(entity) == entity, F.upper(drawn)).otherwise(drawn)


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> tuple[Column, Column]:
    """A keyed one-to-one mapping of pairs below the two sizes."""
    sizes = (left_size, right_size)
    for step in range(4):
        digest = _hash(F.concat_ws(",", left_size, right_size, right), key, f"number {step}")
        drawn = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        left, right = right, F.pmod(left + F.pmod(drawn, sizes[step % 2]), sizes[step % 2])
    return left, right


def _address(entity: Column, key: str) -> Column:
    """Another address; spellings with and without leading zeros have the same one."""
    octets = F.split(entity, r"\.").cast("array<long>")
    size = F.lit(65536).cast("long")
    high, low = _feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], size, size, key)
    return F.concat_ws(".", *[F.floor(part / 256) if first else F.pmod(part, F.lit(256)) for part in (high, low) for first in (1, 0)])


def _number(entity: Column, key: str) -> Column:
    """New digits in the places of the old ones; a country code stays."""
    code = F.regexp_extract(entity, r"^(\+\d{1,3}(?=[ .(-])|\+\d|)", 1)
    rest = entity.substr(F.length(code) + 1, F.length(entity))
    digits = F.regexp_replace(rest, r"\D", "")
    half = F.floor(F.length(digits) / 2).cast("int")
    left, right = digits.substr(F.lit(1), half), digits.substr(half + 1, F.length(digits))
    sizes = [F.rpad(F.lit("1"), F.length(part) + 1, "0").cast("long") for part in (left, right)]
    drawn = _feistel(left.cast("long"), right.cast("long"), *sizes, key)
    fresh = F.concat(*[F.lpad(value.cast("string"), F.length(part), "0") for value, part in zip(drawn, (left, right))])
    places = F.transform(
        F.split(rest, ""),
        lambda sign, i: F.when(
            sign.rlike(r"\d"), fresh.substr(F.length(F.regexp_replace(rest.substr(F.lit(1), i + 1), r"\D", "")), F.lit(1))
        ).otherwise(sign),
    )
    return F.concat(code, F.array_join(places, ""))


def _exchanged(words: Iterable[str], key: str) -> dict[str, str]:
    """Another one of ``words`` for each, the next in an order that only the key reveals."""
    order = sorted(words, key=lambda word: sha256(f"{key}\0order\0{word}".encode()).digest())
    return dict(zip(order, order[1:] + order[:1]))


def _name(entity: Column, key: str, width: int) -> Column:
    """Word by word, so that a surname alone and with a given name agree."""
    given = {name: other for line in GIVEN_NAMES for name, other in _exchanged(line, key).items()}
    letters = {letter: other for line in INITIALS for letter, other in _exchanged(line, key).items()}
    known = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])

    def word(part: Column) -> Column:
        # The second half of a double name may be in lower case, and stays so.
        small = part.rlike(r"^\p{Ll}")
        proper = F.when(small, F.initcap(part)).otherwise(part)
        digits = F.filter(F.split(F.substring(_hash(proper, key, "name"), 1, width), ""), lambda c: c != "")
        syllables = F.when(part.rlike(r"\p{IsCyrillic}"), F.lit(SYLLABLES["cyrillic"])).otherwise(F.lit(SYLLABLES["latin"]))
        made = F.array_join(F.transform(digits, lambda digit: syllables[F.conv(digit, 16, 10).cast("int")]), "")
        title = F.regexp_replace(part, r"\.$", "").isin(TITLES)
        initial = F.translate(part, "".join(letters), "".join(letters.values()))
        other = F.coalesce(F.try_element_at(known, proper), F.initcap(made))
        return F.when(title, part).when(part.rlike(r"^\p{Lu}\.$"), initial).when(small, F.lower(other)).otherwise(other)

    return F.array_join(F.transform(F.split(entity, " "), lambda x: F.array_join(F.transform(F.split(x, "-"), word), "-")), " ")


def _replace_mentions(text: Column, names: Column, key: str, width: int) -> Column:
    """``text`` with the words that are in ``names`` replaced as they are inside a name."""
    made = F.transform(
        F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)),
        lambda word: F.when(F.array_contains(names, word), _name(word, key, width)).otherwise(word),
    )
    return _interleave(F.split(text, _WORD, -1), made)


def _interleave(between: Column, made: Column) -> Column:
    return F.array_join(F.zip_with(between, made, lambda before, new: F.concat(before, F.coalesce(new, F.lit("")))), "")


def collision_free_width(docs: DataFrame, key: str, text_column: str = "text") -> int:
    """The shortest width at which no two distinct entities of ``docs`` share a surrogate."""
    entity = F.col("entity")
    found = docs.select(F.explode(entities(text_column)).alias("entity"))
    # Only these surrogates depend on the width; the others are one-to-one or as long as the entity.
    found = found.where(entity.contains("@") | entity.rlike(_NAME_ONLY))
    # Spellings of one address in upper and lower case are one entity. Names are replaced part by part.
    parts = F.when(entity.contains("@"), F.array(F.lower(entity))).otherwise(F.split(entity, "[ -]"))
    found = stored(found.select(F.explode(parts).alias("entity")).distinct())
    for width in count(_FIRST_WIDTH, 2):
        made = found.groupBy(surrogate(entity, key, width).alias("made")).count()
        if made.where("count > 1").isEmpty():
            return width


def replace_entities(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text_column`` replaced; all else stays as it is.

    Texts without entities, empty and null ones are unchanged. Equal entities
    have equal surrogates in all rows, distinct ones distinct surrogates. Parts
    of a name are also replaced where they stand alone in the same text.
    """
    width = collision_free_width(docs, key, text_column)
    text = F.col(text_column)
    between = F.split(text, _ENTITY, -1)
    found = entities(text)
    made = F.transform(found, lambda entity: surrogate(entity, key, width))
    parts = F.flatten(F.transform(F.filter(found, lambda x: x.rlike(_NAME_ONLY) & ~x.contains("@")), lambda x: F.split(x, "[ -]")))
    names = F.array_distinct(F.filter(parts, lambda part: ~part.isin(TITLES)))
    # As the variable of a function, the names are gathered once a text and not once a word.
    rest = F.transform(
        F.array(names),
        lambda known: F.when(F.size(known) == 0, between).otherwise(
            F.transform(between, lambda piece: _replace_mentions(piece, known, key, width))
        ),
    )[0]
    return docs.withColumn(text_column, F.when(text.rlike(_ENTITY), _interleave(rest, made)).otherwise(text))
