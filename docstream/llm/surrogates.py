"""Replace personal data by surrogates of the same type and form.

Every detected entity gets a replacement derived from a secret key: an e-mail address
becomes another address, a phone number keeps its country code and punctuation, a card
number stays valid by its check digit, a person keeps title, gender and script. One
entity has one surrogate throughout the corpus, however it is written, so mentions stay
linked: numbers go by their digits, addresses by their lower-case form, people by first
and family name. Names found with a title, or after a phrase such as "my name is", are also
replaced where the same text has them without one; people who are only ever named without
either are not found. Surrogates that two entities would share, or that are somebody's real data in the corpus, are drawn
again until all differ. Names and numbers grow with the draws, so none runs out.

Everything runs as DataFrame expressions. A text is cut at its entities, and the pieces
between are put together again with the surrogates; texts without entities pass through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstream.session import new_work_dir

# What stands before a name: titles of women and men, and titles and phrases that leave it open ("n").
TITLES = {
    "f": ["Mrs.", "Ms.", "Miss", "Frau", "Mme", "Madame", "Sra.", "Señora", "г-жа", "κυρία", "κα"],
    "m": ["Mr.", "Sir", "Herr", "M.", "Monsieur", "Sr.", "Señor", "г-н", "κύριος", "κ."],
    "n": [
        "Dr.", "Prof.", "my name is", "My name is", "ich heiße", "Ich heiße", "je m'appelle", "Je m'appelle",
        "me llamo", "Me llamo", "меня зовут", "Меня зовут", "με λένε", "Με λένε",
    ],
}
# First and family names for surrogates, by gender and script.
NAMES = {
    "f_latin": ["Alma", "Bea", "Cora", "Dina", "Elin", "Fay", "Gina", "Hana", "Ida", "Jana", "Kira", "Lena", "Mina", "Nora", "Olga", "Petra"],
    "m_latin": ["Aron", "Ben", "Carl", "Dan", "Emil", "Finn", "Gus", "Hugo", "Ivan", "Jan", "Karl", "Leo", "Max", "Nils", "Otto", "Paul"],
    "n_latin": ["Alex", "Ariel", "Charlie", "Chris", "Eli", "Jona", "Kim", "Luca", "Noa", "Remy", "Robin", "Sam", "Sascha", "Toni", "Uli"],
    "f_cyrillic": ["Анна", "Вера", "Дина", "Ева", "Зоя", "Ида", "Кира", "Лия", "Мира", "Нина", "Ольга", "Рая", "Соня", "Тая", "Уля", "Юля"],
    "m_cyrillic": ["Антон", "Борис", "Вадим", "Глеб", "Денис", "Егор", "Захар", "Иван", "Клим", "Лев", "Марк", "Нил", "Олег", "Павел", "Роман", "Семён"],
    "n_cyrillic": ["Валя", "Женя", "Саша", "Слава", "Шура"],
    "f_greek": ["Άννα", "Δανάη", "Ελένη", "Ζωή", "Ηρώ", "Θάλεια", "Ίριδα", "Κλειώ", "Λυδία", "Μαρία", "Νίκη", "Ξένια", "Ρέα", "Σοφία", "Φανή", "Χαρά"],
    "m_greek": ["Άρης", "Γιάννης", "Δήμος", "Ηλίας", "Θάνος", "Κώστας", "Λάμπρος", "Μάνος", "Νίκος", "Ορέστης", "Πέτρος", "Σπύρος", "Τάσος", "Φώτης"],
    "n_greek": ["Αλέξ", "Κρις"],
}
SYLLABLES = {
    "latin": ["bar", "den", "fel", "gor", "hal", "ker", "lin", "mor", "nev", "pol", "ran", "sel", "tam", "vor", "wil", "zan"],
    "cyrillic": ["бар", "ден", "фел", "гор", "хал", "кер", "лин", "мор", "нев", "пол", "ран", "сел", "там", "вор", "вил", "зан"],
    "greek": ["βαρ", "δεν", "φελ", "γορ", "χαλ", "κερ", "λιν", "μορ", "νεβ", "πολ", "ραν", "σελ", "ταμ", "βορ", "ζιν", "ζαν"],
}
GROW_AFTER = 3
LEAVE_IPV4_AFTER = 64
_TITLE = "|".join(title.replace(".", r"\.") for titles in TITLES.values() for title in titles)
_NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)*"
_LABEL = r"^(?i:password|passwd|secret|token|api_?key)\s?[=:]\s?\"?"
# An ordinary word after a colon, as in "password: required".
_PROSE = r"\s?:\s\p{L}\p{Ll}*(?:-\p{Ll}+)*(?![A-Za-z0-9_/+-])"
# Country codes, none of which begins another.
_COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_CARD = r"[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}\b"
PATTERNS = {
    "email": r"[\p{L}0-9._%+-]{1,64}@[\p{L}0-9-]{1,63}(?:\.[\p{L}0-9-]{1,63}){1,8}",
    "secret": rf"(?i:password|passwd|secret|token|api_?key)(?!{_PROSE})" r"\s?[=:]\s?\"?[A-Za-z0-9_/+-]{8,200}\"?|AKIA[A-Z0-9]{16}|(?:ghp_|sk-)[A-Za-z0-9]{20,200}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}\b",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}\b|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}\b|\b[0-9]{3}-[0-9]{3}-[0-9]{4}\b",
    # With the groups of digits that follow, as a card may begin at any of them.
    "card": rf"\b{_CARD}(?:[ -](?:[0-9]{{4}}){{1,4}}\b){{0,60}}",
    "national_id": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "ip": r"\b(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\b",
    "person": rf"(?<!\p{{L}})(?:{_TITLE}) {_NAME}(?: {_NAME})?",
}
# The kinds in the order in which they are looked for at each place of a text.
ENTITY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())


def entity_kind(entity: Column) -> Column:
    """Which of ``PATTERNS`` found this entity; names without a title are persons."""
    kinds = F.when(entity.rlike(f"^{_NAME}$"), F.lit("person"))
    for kind, pattern in PATTERNS.items():
        kinds = kinds.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind))
    return F.coalesce(kinds, F.lit("secret"))


def _check_digit(digits: Column) -> Column:
    """The Luhn digit that makes a 15-digit prefix a valid card number."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return ((10 - F.aggregate(F.sequence(F.lit(1), F.lit(15)), F.lit(0), add) % 10) % 10).cast("string")


def _cards(entity: Column) -> Column:
    """The digits of the card numbers in groups of digits: those whose check digit is right."""
    starts = F.filter(F.sequence(F.lit(1), F.length(entity)), lambda i: (i == 1) | F.substring(entity, i - 1, F.lit(1)).isin(" ", "-"))
    shown = F.transform(starts, lambda i: F.regexp_extract(F.substring(entity, i, F.lit(19)), f"^{_CARD}", 0))
    digits = F.transform(shown, lambda card: F.regexp_replace(card, "[^0-9]", ""))
    return F.array_distinct(F.filter(digits, lambda card: (card != "") & (F.substring(card, 16, 1) == _check_digit(F.substring(card, 1, 15)))))


def _identities(entity: Column, kind: Column, role: Column) -> Column:
    """What an entity is apart from its format, as structs of ``kind`` and ``id``: two for a first and a family name.

    Other numbers that look like cards have none.
    ``role`` says what a name without a title is: "family", or "f", "m" or "n" for a woman's, a man's or anybody's first name.
    """
    digits = F.regexp_replace(entity, "[^0-9]", "")
    one = (
        F.when(kind == "email", F.lower(entity))
        # Numbers without a country code are North American.
        .when(kind == "phone", F.when(entity.startswith("+"), digits).otherwise(F.concat(F.lit("1"), digits)))
        .when(kind == "national_id", digits)
        .when(kind == "iban", F.replace(entity, F.lit(" "), F.lit("")))
        .when(kind == "secret", F.regexp_replace(F.regexp_replace(entity, _LABEL, ""), '"$', ""))
        .otherwise(entity)
    )
    part = lambda kind, id_: F.struct(kind.alias("kind"), id_.alias("id"))
    title = F.regexp_extract(entity, rf"^({_TITLE}) ", 1)
    names = F.split(F.lower(F.regexp_replace(entity, rf"^(?:{_TITLE}) ", "")), " ")
    sex = F.when(title.isin(TITLES["f"]), "f").when(title.isin(TITLES["m"]), "m").otherwise("n")
    family = part(F.lit("family"), F.element_at(names, -1))
    person = (
        F.when(role != "", F.array(part(role, names[0])))
        .when(F.size(names) > 1, F.array(part(sex, names[0]), family))
        .otherwise(F.array(family))
    )
    cards = F.transform(_cards(entity), lambda card: part(F.lit("card"), card))
    return F.when(kind == "person", person).when(kind == "card", cards).otherwise(F.array(part(kind, one)))


def _noise(kind: Column, id_: Column, key: str, attempt: Column) -> Column:
    """64 hexadecimal digits that only the key's holder can derive."""
    return F.sha2(F.concat_ws("\x00", F.lit(key), F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), kind, id_), 256)), 256)


def _number(noise: Column, at: int, below: int) -> Column:
    return (F.conv(F.substring(noise, at, 6), 16, 10).cast("bigint") % below).cast("int")


def _pick(choices: list[str], noise: Column, at: int) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), _number(noise, at, len(choices)) + 1)


def _same_form(text: Column, stream: Column, keep: Column | int = 0) -> Column:
    """Other digits and letters in the places of the text's own, after the first ``keep`` characters.

    Digits stay digits, letters keep their case and a to f their range, as in hexadecimal
    numbers; punctuation becomes letters.
    """
    keep = F.lit(keep) if isinstance(keep, int) else keep

    def other(char: Column, i: Column) -> Column:
        drawn = F.conv(F.substring(stream, (F.pmod(i * 3, F.lit(250)) + 1).cast("int"), F.lit(4)), 16, 10).cast("int")
        letter = lambda first: F.char(drawn % 26 + first)
        return (
            F.when((i < keep) | (char == ""), char)
            .when(char.rlike("[0-9]"), (drawn % 10).cast("string"))
            .when(char.rlike("[a-f]"), F.char(drawn % 6 + 97))
            .when(char.rlike("[A-Z]"), letter(65))
            .otherwise(letter(97))
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def with_surrogates(identities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add each identity's ``surrogate`` at a given attempt to ``kind`` and ``id``."""
    noise, more = F.col("noise"), [F.sha2(F.concat(F.col("noise"), F.lit(sign)), 256) for sign in "+-*"]
    # Columns of their own, so that no hash is computed anew for every character.
    drawn = identities.withColumn("noise", _noise(F.col("kind"), F.col("id"), key, F.lit(attempt))).withColumn("stream", F.concat(noise, *more))
    drawn = drawn.withColumn("digits", F.when(F.col("kind") == "card", F.substring(_same_form(F.col("id"), F.col("stream"), 1), 1, 15)))
    new = _surrogate(F.col("id"), F.col("kind"), noise, F.col("stream"), F.col("digits"), attempt)
    return drawn.withColumn("surrogate", new).select("kind", "id", "surrogate")


def _surrogate(id_: Column, kind: Column, noise: Column, stream: Column, digits: Column, attempt: int) -> Column:
    # The first draws keep the length of numbers; later ones add digits, as short forms have few numbers.
    grown = F.concat(id_, F.lit("0" * (attempt // GROW_AFTER)))
    cyrillic, greek = id_.rlike(r"\p{IsCyrillic}"), id_.rlike(r"\p{IsGreek}")

    def pick(choices: dict[str, list[str]], source: Column, at: int) -> Column:
        own = {script: _pick(choices[script], source, at) for script in SYLLABLES}
        return F.when(cyrillic, own["cyrillic"]).when(greek, own["greek"]).otherwise(own["latin"])

    syllables = [pick(SYLLABLES, stream, at) for at in range(7, 31 + 6 * min(attempt, 36), 6)]
    first = {sex: pick({script: NAMES[f"{sex}_{script}"] for script in SYLLABLES}, noise, 1) for sex in TITLES}
    first = {sex: F.lower(F.concat(name, *syllables[4:])) for sex, name in first.items()}
    email = F.concat(
        F.lower(F.when(cyrillic | greek, F.lit("user")).otherwise(_pick(NAMES["f_latin"] + NAMES["m_latin"], noise, 1))),
        F.lit("."), F.substring(noise, 8, 12), F.lit("@mail.invalid"),
    )
    # Addresses of the reserved block 240.0.0.0/4 belong to nobody; later draws take any that the corpus doesn't have.
    block = _number(noise, 19, 16) + 240 if attempt < GROW_AFTER else _number(noise, 19, 256)
    ip = F.concat_ws(".", block.cast("string"), *[_number(noise, at, 256).cast("string") for at in (1, 7, 13)])
    if attempt >= LEAVE_IPV4_AFTER:  # only a corpus with nearly all IPv4 addresses comes here
        ip = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(noise, at, 4) for at in range(1, 25, 4)])
    length = lambda pattern: F.length(F.regexp_extract(id_, pattern, 0))
    return (
        F.when(kind == "email", email)
        .when(kind == "family", F.concat(*syllables))
        .when(kind == "f", first["f"])
        .when(kind == "m", first["m"])
        .when(kind == "n", first["n"])
        .when(kind == "ip", ip)
        .when(kind == "card", F.concat(digits, _check_digit(digits)))
        .when(kind == "phone", _same_form(grown, stream, length(_COUNTRY)))
        .when(kind == "secret", _same_form(grown, stream, length("^(?:AKIA|ghp_|sk-)")))
        .when(kind == "iban", _same_form(id_, stream, 2))
        .otherwise(_same_form(grown, stream))
    )


def _in_format(entity: Column, kind: Column, new: Column, first: Column, cards: Column) -> Column:
    """An identity's surrogate ``new``, a person's ``first`` name and the ``cards`` replaced, written as the entity is."""
    digits = F.aggregate(cards, F.regexp_replace(entity, "[^0-9]", ""), lambda text, card: F.replace(text, card["id"], card["surrogate"]))
    new_digits = F.when(kind == "card", digits).when((kind == "phone") & ~entity.startswith("+"), F.substring(new, 2, 1000)).otherwise(new)
    # Each character but punctuation takes the surrogate's next one; what is left over follows.
    count = lambda text: F.length(F.regexp_replace(text, "[^0-9A-Z]", ""))
    place = lambda char, i: F.when(char.rlike("[0-9A-Z]"), F.substring(new_digits, count(F.substring(entity, F.lit(1), i + 1)), F.lit(1))).otherwise(char)
    placed = F.concat(F.array_join(F.transform(F.split(entity, ""), place), ""), F.substring(new_digits, count(entity) + 1, F.lit(1000)))
    title = F.regexp_extract(entity, rf"^({_TITLE}) ", 1)
    return (
        F.when(kind == "email", F.when(entity.rlike(r"\p{Lu}") & (entity == F.upper(entity)), F.upper(new)).otherwise(new))
        .when(kind == "person", F.concat_ws(" ", F.when(title != "", title), F.initcap(first), F.initcap(new)))
        .when(kind == "secret", F.concat(F.regexp_extract(entity, _LABEL, 0), new, F.regexp_extract(entity, '("?)$', 1)))
        .when(kind == "ip", new)
        .otherwise(placed)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``role`` and a ``surrogate`` for each distinct pair of the first two that is personal.

    Surrogates belong to identities and are all different. One that several identities
    drew stays with the first of them; the others, and those that drew another identity of
    the corpus, draw again until none is left over.
    """
    spark = entities.sparkSession
    path = new_work_dir(spark, "surrogates")
    entity, kind = F.col("entity"), F.col("_kind")
    parts = entities.select("entity", "role").distinct().withColumn("_kind", entity_kind(entity))
    parts.select("*", F.explode(_identities(entity, kind, F.col("role"))).alias("_part")).select("entity", "role", "_kind", "_part.*").write.parquet(f"{path}/entities")
    parts = spark.read.parquet(f"{path}/entities")
    parts.select("kind", "id").distinct().write.parquet(f"{path}/identities")
    every = spark.read.parquet(f"{path}/identities")
    open_, done, attempt = every, [], 0
    while True:
        with_surrogates(open_, key, attempt).write.parquet(f"{path}/drawn-{attempt}")
        drawn = spark.read.parquet(f"{path}/drawn-{attempt}")
        taken = [every.select("kind", F.col("id").alias("surrogate")), *[table.select("kind", "surrogate") for table in done]]
        free = drawn.join(reduce(DataFrame.union, taken), ["kind", "surrogate"], "left_anti")
        winners = free.groupBy("kind", "surrogate").agg(F.min("id").alias("id"))
        winners.write.parquet(f"{path}/done-{attempt}")
        done.append(spark.read.parquet(f"{path}/done-{attempt}"))
        open_ = drawn.join(done[-1], ["kind", "id"], "left_anti").select("kind", "id")
        if open_.isEmpty():
            break
        attempt += 1
    is_first = F.col("kind").isin(*TITLES)
    new = [F.max(F.when(is_first if first else ~is_first, F.col("surrogate"))) for first in (False, True)]
    cards = F.sort_array(F.collect_list(F.when(F.col("kind") == "card", F.struct("id", "surrogate"))))
    both = parts.join(reduce(DataFrame.unionByName, done), ["kind", "id"]).groupBy("entity", "role", "_kind").agg(new[0].alias("_new"), new[1].alias("_first"), cards.alias("_cards"))
    return both.select("entity", "role", _in_format(entity, kind, F.col("_new"), F.col("_first"), F.col("_cards")).alias("surrogate"))


def _titled_names(found: Column) -> dict[str, Column]:
    """The family names and, by gender, the first names of the entities that are persons with a title."""
    def names(titles: list[str], first: bool) -> Column:
        title = "|".join(title.replace(".", r"\.") for title in titles)
        pattern = rf"^(?:{title}) {_NAME}{' ' + _NAME if first else ''}"
        people = F.filter(found, lambda entity: entity.rlike(pattern))
        bare = F.transform(people, lambda entity: F.split(F.regexp_replace(entity, rf"^(?:{title}) ", ""), " "))
        return F.array_distinct(F.transform(bare, lambda words: words[0] if first else F.element_at(words, -1)))

    return {"family": names(sum(TITLES.values(), []), False)} | {sex: names(titles, True) for sex, titles in TITLES.items()}


def replace_entities(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace every entity in every whole text; all other characters, columns and rows stay.

    ``count`` names a column to add with the number of entities replaced. Null texts stay
    null, with 0 entities. Repeated rows and equal texts are changed alike; other columns may
    have any name. A secret that is an ordinary word after a colon and a blank stays, as most
    such words are prose. ``docs`` must
    give the same rows each time it is read.
    """
    spark = docs.sparkSession
    found = F.regexp_extract_all(F.col(text), F.lit(f"({ENTITY})"), F.lit(1))
    # Rows are told apart by their text, which is all that decides the outcome.
    row = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.col(text), F.lit(1)).alias("b"))
    path = new_work_dir(spark, "entities")
    mentions = docs.select(row.alias("_row"), F.col(text).alias("_text"), found.alias("_found")).where(F.size("_found") > 0)
    mentions = mentions.withColumns({f"_{part}": names for part, names in _titled_names(F.col("_found")).items()})
    # Longer names first, as one may begin another.
    names = F.array_join(F.sort_array(F.array_distinct(F.concat("_family", "_f", "_m", "_n")), asc=False), "|")
    names = F.when(F.size("_family") > 0, F.concat(F.lit(r"|(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))).otherwise("")
    again = F.regexp_extract_all(F.col("_text"), F.concat(F.lit(f"({ENTITY}"), F.col("_names"), F.lit(")")), F.lit(1))
    role = lambda entity: (
        F.when(~entity.rlike(f"^{_NAME}$"), "")
        .when(F.array_contains("_family", entity), "family")
        .when(F.array_contains("_f", entity), "f")
        .when(F.array_contains("_m", entity), "m")
        .otherwise("n")
    )
    roles = F.transform(F.col("_found"), lambda entity: F.struct(entity.alias("entity"), F.when(F.col("_names") == "", "").otherwise(role(entity)).alias("role")))
    mentions = mentions.withColumn("_names", names).withColumn("_found", F.when(F.col("_names") == "", F.col("_found")).otherwise(again))
    mentions.select("_row", "_names", roles.alias("_found")).write.parquet(path)
    mentions = spark.read.parquet(path).distinct().select("_row", "_names", F.posexplode("_found").alias("_at", "_one"))
    # A text's names go with its first entity alone.
    mentions = mentions.select("_row", "_at", "_one.*", F.when(F.col("_at") == 0, F.col("_names")).alias("_names"))
    pairs = mentions.join(assign_surrogates(mentions, key), ["entity", "role"], "left")
    ordered = F.array_sort(F.collect_list(F.struct("_at", F.coalesce("surrogate", "entity").alias("surrogate"))))
    changes = pairs.groupBy("_row").agg(F.transform(ordered, lambda pair: pair["surrogate"]).alias("_new"), F.max("_names").alias("_names"), F.count("surrogate").cast("int").alias("_count"))
    kept = [c for c in docs.columns if c != count]
    own = F.col(str(kept.index(text)))
    pieces = F.split(own, F.concat(F.lit(ENTITY), F.col("_names")), -1)
    woven = F.zip_with(pieces, F.col("_new"), lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    changed = F.when(F.col("_new").isNull(), own).otherwise(F.array_join(woven, ""))
    # Beside the changes, the columns have numbers for names, which can't clash.
    numbered = docs.select(row.alias("_row"), *[F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(kept)])
    columns = [(changed if c == text else F.col(str(i))).alias(c) for i, c in enumerate(kept)]
    if count:
        columns.append(F.coalesce("_count", F.lit(0)).alias(count))
    return numbered.join(changes, "_row", "left").select(*columns)
