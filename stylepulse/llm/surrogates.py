"""Personal data replaced by surrogates that keep type, format and identity.

E-mail and IP addresses, phone, card, account and social security numbers, access keys and names
after a title are found by pattern; in the same document, later mentions of these names without
their title are found too. Each is reduced to identities, such as the digits of a phone
number or the words of a name, and every identity gets a surrogate drawn from a keyed hash:
digits for digits, letters for letters, valid card numbers for valid ones, names of the same
gender and script. Two identities that draw the same surrogate, or one that exists in the
texts, are told apart by drawing again. So the same person or number has the same surrogate in
every document and spelling, and different ones stay different. A word that is a first and
a family name, or a man's and a woman's, has one surrogate; initials are left out.

Null and empty texts stay as they are, very long ones are searched whole, and an empty table
gives no rows. Repeated rows are treated alike. All columns are kept.
Only built-in functions are used, and texts without personal data aren't shuffled.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stylepulse.llm.corpus import checkpointed, read, row_key

#: Session setting with the secret key; Spark hides settings of such a name in its logs. Without it each
#: run draws a new key, and surrogates differ between runs.
KEY_SETTING = "stylepulse.surrogates.secret"

MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Госпожа"]
#: Titles of men and women alike.
TITLES = ["Dr", "Prof", "Professor", "Professorin", "Доктор", "Профессор"]
_ANY_TITLE = rf"(?:{'|'.join(sorted(MALE_TITLES + FEMALE_TITLES + TITLES, key=len, reverse=True))})\.?"
_NAME = r"\p{Lu}\p{L}{1,40}(?:['’-]\p{Lu}\p{L}{1,40}){0,3}(?!\p{L})"
_FAMILY_NAME = rf"(?:(?:Mc|Mac|O['’]|D['’]|De|Van|Le|La)?{_NAME})"
_INITIAL = r"\p{Lu}\.(?:-?\p{Lu}\.){0,2}"
_PARTICLE = r"(?:(?:van|von|de|der|den|del|della|di|da|dos|du|la|le|ten|ter|zu) ){0,3}"
#: Type of entity: pattern. Where several fit, the first one counts.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "name": rf"\b(?:{_ANY_TITLE} ){{1,3}}(?:{_INITIAL} ?){{0,3}}{_PARTICLE}{_FAMILY_NAME}(?: (?:{_INITIAL} ?){{0,3}}{_PARTICLE}{_FAMILY_NAME}){{0,3}}",
    "key": r"(?<![\p{L}\p{N}_])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{36})(?![\p{L}\p{N}_])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ipv6": r"(?<![\p{L}\p{N}_:.])(?=[A-Fa-f:]{0,30}[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\p{L}\p{N}_:])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "phone": r"(?<![\d\p{L}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\d)",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
_HINT = rf"[0-9@]|[a-f]{{32}}|[A-F]{{32}}|gh[a-z]_|{_ANY_TITLE} "

#: Names to draw from, by role and script.
NAMES = {
    "male latin": "Adam Bruno Carl David Edgar Felix Georg Hugo Ivan Jonas Karl Louis Martin Nils Oscar Paul Quentin Robert Simon Thomas Urban Victor Walter Xavier",
    "female latin": "Anna Bella Clara Diana Elena Flora Greta Helen Irene Julia Karin Laura Maria Nora Olivia Paula Rosa Sofia Teresa Ursula Vera Wanda Yvonne Zoe",
    "family latin": "Abbot Berger Castell Dumont Engel Fischer Garner Holm Iversen Jansen Keller Lambert Moreau Norden Olsen Parker Quint Romero Santos Turner Ulrich Vidal Weber Zeller",
    "male cyrillic": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Николай Павел",
    "female cyrillic": "Анна Вера Галина Дарья Елена Зоя Ирина Ксения Лариса Мария Нина Ольга",
    "family cyrillic": "Бондаренко Гончаренко Дорошенко Кравченко Лысенко Марченко Науменко Петренко Романенко Савченко Тимошенко Шевченко",
}
_ROLES = ["female", "male", "family", "given"]
_MOST_ATTEMPTS = 50
_DIGIT_TYPES = ("phone", "card", "ssn")
#: Types whose letters are hexadecimal digits.
_HEX_TYPES = ("key", "ipv6")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _name_words(surface: Column) -> Column:
    """The words of a titled name, without titles, initials and particles."""
    return F.regexp_extract_all(F.regexp_replace(surface, rf"^(?:{_ANY_TITLE} )+|{_INITIAL}", ""), F.lit(_NAME), F.lit(0))


def _one_role(identities: DataFrame) -> DataFrame:
    """Each name word with a single role: that of a woman's or man's first name if it ever is one."""
    name = F.col("type").contains(" ")
    order = F.when(name, F.array_position(F.array(*map(F.lit, _ROLES)), F.split("type", " ")[0]))
    best = F.min(F.struct(order.alias("order"), "type")).over(Window.partitionBy(name, "identity"))
    return identities.withColumn("type", F.when(name, best["type"]).otherwise(F.col("type")))


def _identities(surface: Column) -> Column:
    """The things that a found text names, each as (type, identity)."""
    kind = F.lit("phone")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(surface.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    one = lambda name, value: F.struct(name.alias("type"), value.alias("identity"))
    plain = F.when(kind.isin(*_DIGIT_TYPES), _digits(surface)).otherwise(F.lower(surface))
    parts = _name_words(surface)
    titled = lambda titles: surface.rlike(rf"^(?:{_ANY_TITLE} )*(?:{'|'.join(titles)})\.? ")
    gender = F.when(titled(FEMALE_TITLES), "female").when(titled(MALE_TITLES), "male").otherwise("given")
    script = lambda word: F.when(word.rlike(r"\p{IsCyrillic}"), " cyrillic").otherwise(" latin")
    role = lambda word, at: F.concat(F.when(at == F.size(parts) - 1, "family").otherwise(gender), script(word))
    return F.when(kind == "name", F.transform(parts, lambda word, at: one(role(word, at), F.lower(word)))).otherwise(F.array(one(kind, plain)))


def _luhn(digits: Column) -> Column:
    """The sum of a card number's check, which is a multiple of ten for valid ones."""
    def weighted(digit: Column, at: Column) -> Column:
        doubled = digit.cast("int") * (1 + at % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    terms = F.transform(F.reverse(F.split(digits, "")), weighted)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _drawn() -> Column:
    """A surrogate for ``identity`` of ``type``, drawn by its ``seed``, another one for each ``attempt``."""
    kind, identity = F.col("type"), F.col("identity")
    seed = F.sha2(F.concat_ws("|", "seed", F.col("attempt").cast("string")).cast("binary"), 256)
    number = lambda place, most: F.pmod(F.xxhash64(seed, place), F.lit(most)).cast("int")
    letters = lambda place, most: F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), number(place, most) + 1, F.lit(1))
    ending = F.char_length(F.regexp_extract(identity, r"\.[^.]*$", 0))

    def character(value: Column, at: Column) -> Column:
        fixed = ((kind == "email") & (at >= F.char_length(identity) - ending)) | (kind.isin("phone", "card") & (at == 0)) | ((kind == "iban") & (at < 2))
        letter = F.when(kind.isin(*_HEX_TYPES), letters(at, 6)).otherwise(letters(at, 26))
        return F.when(fixed, value).when(value.rlike(r"\d"), number(at, 10).cast("string")).when(value.rlike(r"\p{L}"), letter).otherwise(value)

    scrambled = F.array_join(F.transform(F.split(identity, ""), character), "")
    stem = F.substring(scrambled, F.lit(1), F.char_length(scrambled) - 1)
    check = F.pmod(_luhn(identity) - _luhn(F.concat(stem, F.lit("0"))), F.lit(10)).cast("string")
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda at: (number(at, 254) + 1).cast("string")), ".")
    drawn = F.when(kind == "ip", octets).when(kind == "card", F.concat(stem, check)).otherwise(scrambled)
    syllable = lambda at: F.concat(letters(at, 26), F.substring(F.lit("aeiou"), number(-at, 5) + 1, F.lit(1)))
    endings = F.array_join(F.transform(F.slice(F.sequence(F.lit(0), F.col("attempt")), F.lit(2), F.col("attempt") + 1), syllable), "")
    given = {f"given {script}": f"{NAMES[f'female {script}']} {NAMES[f'male {script}']}" for script in ("latin", "cyrillic")}
    for role, names in (NAMES | given).items():
        pool = F.array(*map(F.lit, names.split()))
        drawn = F.when(kind == role, F.concat(F.get(pool, number(F.lit(0), len(names.split()))), endings)).otherwise(drawn)
    return drawn


def dictionary(identities: DataFrame, secret: str) -> DataFrame:
    """``surrogate`` for every distinct (type, identity); none is drawn twice or is an identity itself.

    Names drawn again get one more syllable each time, so they never run out. Raises an error
    if numbers of some format do.
    """
    # Read from a table, the key is in no plan and so in no log.
    key = identities.sparkSession.createDataFrame([(secret,)], "key string").scalar()
    seed = F.sha2(F.concat_ws("|", key, "type", "identity").cast("binary"), 256)
    open_ones = checkpointed(identities.distinct().select("type", "identity", seed.alias("seed"), F.lit(0).alias("attempt")))
    known = open_ones.select("type", F.col("identity").alias("taken"))
    settled, attempts = None, 0
    while not open_ones.isEmpty():
        attempts += 1
        if attempts > _MOST_ATTEMPTS:
            raise ValueError("Too many different numbers of one format to give each a surrogate of its own")
        drawn = open_ones.withColumn("surrogate", _drawn())
        used = known.select("type", "taken") if settled is None else known.union(settled.select("type", F.lower("surrogate")))
        clear = drawn.join(used, (drawn["type"] == used["type"]) & (F.lower("surrogate") == used["taken"]), "left_anti")
        first = clear.groupBy("type", "surrogate").agg(F.min("identity").alias("identity"))
        settled = checkpointed(first.select("type", "identity", "surrogate") if settled is None else settled.union(first.select("type", "identity", "surrogate")))
        open_ones = checkpointed(open_ones.join(settled, ["type", "identity"], "left_anti").withColumn("attempt", F.col("attempt") + 1))
    return settled if settled is not None else open_ones.withColumn("surrogate", F.lit("")).drop("attempt", "seed")


def _rendered(surface: Column, surrogates: Column) -> Column:
    """A surrogate written as the text it replaces: with its separators, capitals and title."""
    value = surrogates[0]["surrogate"]
    is_name = surrogates[0]["type"].rlike(" ")
    named = F.concat(F.regexp_extract(surface, rf"^(?:{_ANY_TITLE} )+", 0), F.array_join(F.transform(surrogates, lambda part: part["surrogate"]), " "))
    digits = F.aggregate(
        F.split(surface, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda state, char: F.when(char.rlike(r"\d"), F.struct(F.concat(state["text"], F.substring(value, state["next"], F.lit(1))).alias("text"), (state["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(state["text"], char).alias("text"), state["next"].alias("next"))),
        lambda state: state["text"],
    )
    cased = F.array_join(F.zip_with(F.split(surface, ""), F.split(value, ""), lambda old, new: F.when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)), "")
    kind = surrogates[0]["type"]
    return F.when(is_name, named).when(kind == "ip", value).when(kind.isin(*_DIGIT_TYPES), digits).otherwise(cased)


def _mentions(between: Column, names: Column) -> Column:
    """Text with known names replaced where they stand without a title."""
    found = F.transform(
        F.regexp_extract_all(between, F.lit(_NAME), F.lit(0)),
        lambda word: F.coalesce(F.when(word == F.upper(word), F.upper(names[F.lower(word)])).otherwise(names[F.lower(word)]), word),
    )
    return F.array_join(F.zip_with(F.split(between, _NAME, -1), found, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit("")))), "")


def replace_personal_data(docs: DataFrame, secret: str, *, text: str = "text") -> DataFrame:
    """``docs`` with surrogates for the personal data in ``text``, and the number of places found by pattern in ``n_replaced``."""
    columns = [name for name in docs.columns if name != "n_replaced"]
    has_any = F.coalesce(F.col(text).rlike(_HINT) & F.col(text).rlike(ANY), F.lit(False))
    clean = docs.where(~has_any).select(*columns, F.lit(0).alias("n_replaced"))

    touched = docs.where(has_any).select(F.struct(*columns).alias("data"), row_key(F.col(text)).alias("row"), F.col(text).alias("text"))
    found = checkpointed(touched.select("row", F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("at", "surface")).distinct())
    named = found.select("surface").distinct().select("surface", F.posexplode(_identities(F.col("surface"))).alias("part", "named"))
    parts = checkpointed(_one_role(named.select("surface", "part", "named.*")))
    known = dictionary(parts.select("type", "identity"), secret)
    written = parts.join(known, ["type", "identity"]).groupBy("surface").agg(F.array_sort(F.collect_list(F.struct("part", "type", "surrogate", "identity"))).alias("surrogates"))
    name_words = F.when(F.col("surrogates")[0]["type"].contains(" "), F.transform("surrogates", lambda part: F.struct(part["identity"], part["surrogate"])))
    written = written.select("surface", _rendered(F.col("surface"), F.col("surrogates")).alias("written"), name_words.alias("names"))
    by_row = found.join(written, "surface").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("at", "written"))).alias("written"), F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names")
    )
    pieces = F.zip_with(
        F.split("text", ANY, -1), F.transform("written", lambda part: part["written"]),
        lambda between, surrogate: F.concat(F.when(F.size("names") > 0, _mentions(between, F.col("names"))).otherwise(between), F.coalesce(surrogate, F.lit(""))),
    )
    changed = touched.join(by_row, "row").select("data", F.array_join(pieces, "").alias("new"), F.size("written").alias("n_replaced"))
    return clean.unionByName(changed.select(*(F.col("new").alias(name) if name == text else F.col(f"data.{name}") for name in columns), "n_replaced"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))
