"""Replaces personal data in texts by made-up values of the same kind.

Each distinct entity gets one surrogate, drawn from a secret key, so that an
entity reads the same wherever it occurs and different entities stay
different.  Surrogates keep the form: digits and letters stand where they
stood, card numbers keep their checksum, and persons keep gender, script and
form of address.  All mentions of a family name get the same one, with or
without a given name.  Where a form has too few values for all its entities,
surrogates grow longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgauge.llm.storage import new_folder, stored

MALE = r"Mr|Herrn?|Monsieur|Señor|Sr|Г-н"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа"
# Given names that tell a person without a form of address, by gender.
MALE_NAMES = ("Adam Alexander Andreas Antonio Ben Bob Carlos Christian Daniel David Diego Frank George Hans Henry Jack James Jan Jean John José Juan Karl "
              "Louis Luis Marco Mark Martin Max Michael Miguel Paul Pedro Peter Pierre Robert Stefan Thomas William Алексей Дмитрий Иван Николай Сергей")
FEMALE_NAMES = ("Alice Ana Andrea Anna Barbara Carmen Caroline Charlotte Claire Elena Elizabeth Emily Emma Eva Hannah Helen Isabel Jane Jennifer Julia "
                "Katharina Laura Linda Lisa Lucía Maria María Marie Mary Monika Nicole Olivia Paula Sabine Sarah Sofia Sophie Susan Анна Елена Мария Ольга Татьяна")
# Kinds of personal data in the order in which they are tried; no match inside a longer word or number.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<=(?:token|secret|password|passwd|api_key|apikey)[\"']? ?[:=] ?[\"']?)[A-Za-z0-9+/_-]{12,}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\p{L}\p{N}])(?:\+(?=(?:[ .()-]*\d){7})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
             r"|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:(?:{MALE}|{FEMALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
              rf"|(?:{'|'.join(f'{MALE_NAMES} {FEMALE_NAMES}'.split())}) \p{{Lu}}[\p{{L}}'-]+)",
}
ANY = "|".join(KINDS.values())
# Given names by gender and script, and syllables of family names.
GIVEN = {
    ("m", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Marco Nils Oscar Paul Simon Tom Victor Walter",
    ("f", "latin"): "Alice Berta Clara Diana Emma Flora Greta Helen Irene Julia Karen Laura Maria Nina Olga Petra Rosa Sara Tina Vera",
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Сергей Тимур Юрий",
    ("f", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Софья Юлия",
}
FAMILY = {"latin": "ba de fi go lu ma ne ri so ta ve wi ka lo mi nu", "cyrillic": "ба де фи го лу ма не ри со та ве ви ка ло ми ну"}
DIGITS, SMALL, LARGE, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"


def kind_of(mention: Column) -> Column:
    """The first kind whose pattern fits a whole mention."""
    context = F.lit('token = "')
    out = F.lit("secret")
    for kind, pattern in reversed(KINDS.items()):
        if kind != "secret":
            out = F.when(F.regexp_extract(mention, f"^(?:{pattern})$", 0) != "", F.lit(kind)).otherwise(out)
    return F.when(F.regexp_extract(F.concat(context, mention), KINDS["secret"], 0) == mention,
                  F.when(out == "person", "secret").otherwise(out)).otherwise(out)


def entity_of(kind: Column, mention: Column) -> Column:
    """What all ways of writing an entity have in common."""
    return (F.when(kind == "email", F.lower(mention))
            .when(kind.isin("card", "phone", "national_id"), F.regexp_replace(mention, r"\D", ""))
            .when(kind == "iban", F.regexp_replace(mention, " ", ""))
            .otherwise(mention))


def _number(digest: Column, place, below: int) -> Column:
    """A number below ``below`` from four hexadecimal digits of ``digest``."""
    at = F.pmod(F.lit(place) * 3 if isinstance(place, int) else place * 3, F.lit(120)) + 1
    return F.pmod(F.conv(F.substring(digest, at, F.lit(4)), 16, 10).cast("int"), F.lit(below)).cast("int")


def _letter(digest: Column, place: Column, letters: str) -> Column:
    return F.substring(F.lit(letters), _number(digest, place, len(letters)) + 1, F.lit(1))


def _redrawn(digest: Column, value: Column) -> Column:
    """``value`` with every letter and digit drawn anew, of the same sort."""
    def draw(char, place):
        return (F.when(char.between("0", "9"), _letter(digest, place, DIGITS))
                .when(char.between("A", "Z"), _letter(digest, place, LARGE))
                .when(char.rlike(r"\p{L}"), _letter(digest, place, SMALL)).otherwise(char))
    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _checksum(digits: Column) -> Column:
    """The Luhn sum modulo 10; 0 for valid card numbers."""
    def weighed(char, place):
        twice = char.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    weights = F.transform(F.split(F.reverse(digits), ""), weighed)
    return F.aggregate(weights, F.lit(0), lambda a, b: a + b) % 10


def _syllables(digest: Column, count, cyrillic: Column) -> Column:
    """``count`` syllables in the script of a name."""
    syllables = F.split(F.when(cyrillic, FAMILY["cyrillic"]).otherwise(FAMILY["latin"]), " ")
    drawn = F.transform(F.sequence(F.lit(1), count), lambda i: F.get(syllables, _number(digest, i, 16)))
    return F.when(count > 0, F.array_join(drawn, "")).otherwise("")


def _person(key: str, turn: Column, name: Column) -> Column:
    """Title, given and family name; a later turn changes the given name, or the family name where it stands alone."""
    title = F.regexp_extract(name, rf"^(?:{MALE}|{FEMALE})\.? ", 0)
    names = F.split(F.substring(name, F.length(title) + 1, F.length(name)), " ")
    whole, cyrillic = F.size(names) > 1, name.rlike(r"\p{IsCyrillic}")
    female = title.rlike(f"^(?:{FEMALE})[. ]") | ((title == "") & names[0].isin(FEMALE_NAMES.split()))
    digest = lambda *parts: F.sha2(F.concat_ws("|", F.lit(key), *parts), 512)
    again = digest(F.lit("again"), turn.cast("string"), name)

    def given(gender: str, script: str) -> Column:
        choice = GIVEN[gender, script].split()
        return F.get(F.array(*map(F.lit, choice)), _number(digest(F.lit("given"), turn.cast("string"), names[0]), 1, len(choice)))
    first = F.when(female & cyrillic, given("f", "cyrillic")).when(female, given("f", "latin")).when(
        cyrillic, given("m", "cyrillic")).otherwise(given("m", "latin"))
    family = _syllables(digest(F.lit("family"), F.element_at(names, -1)), F.lit(5), cyrillic)
    return F.concat(title, F.when(whole, F.concat(first, _syllables(again, F.greatest(turn - 2, F.lit(0)), cyrillic), F.lit(" "))).otherwise(""),
                    F.initcap(F.concat(family, F.when(whole, "").otherwise(_syllables(again, turn, cyrillic)))))


def surrogate(kind: Column, entity: Column, turn: Column, key: str) -> Column:
    """The ``turn``-th surrogate of an entity under ``key``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), kind, entity), 512)
    # The first digit of a number tells its country or issuer and stays.
    digits = F.when(kind.isin("card", "phone"), F.concat(F.substring(entity, 1, 1), F.substring(
        _redrawn(digest, entity), F.lit(2), F.length(entity)))).otherwise(_redrawn(digest, entity))
    stem = F.substring(digits, F.lit(1), F.length(digits) - 1)
    card = F.concat(stem, F.pmod(_checksum(entity) - _checksum(F.concat(stem, F.lit("0"))), F.lit(10)).cast("string"))
    # After some turns, further digits make room for more values.
    extra = F.greatest(turn - 3, F.lit(0))
    more = F.when(extra > 0, F.array_join(F.transform(F.sequence(F.lit(1), extra), lambda i: _letter(digest, i + 7, DIGITS)), "")).otherwise("")
    octets = F.concat_ws(".", *[(_number(digest, i, 254) + 1).cast("string") for i in range(4)])
    hexadecimal = F.array_join(F.transform(F.split(entity, ""), lambda c, i: _letter(digest, i, HEX)), "")
    mail = F.concat(_redrawn(digest, F.substring_index(entity, "@", 1)), more, F.lit("@mail"), _number(digest, 39, 1000).cast("string"),
                    F.lit(".example."), F.when(F.substring_index(entity, ".", -1).isin("com", "net", "org"),
                                               F.substring_index(entity, ".", -1)).otherwise("com"))
    return (F.when(kind == "email", mail).when(kind == "card", card).when(kind == "ip", octets)
            .when(kind == "person", _person(key, turn, entity))
            .when(kind == "iban", F.concat(F.substring(entity, F.lit(1), F.lit(2)), F.substring(digits, F.lit(3), F.length(entity)), more))
            .when((kind == "secret") & entity.rlike("^[0-9a-f]+$"), F.concat(hexadecimal, more)).otherwise(F.concat(digits, more)))


def assign_surrogates(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """``surrogate`` for each distinct (kind, entity), no two alike.

    A surrogate that another entity has too, or that is itself an entity of
    the data, is drawn again, until none is left.
    """
    drawn = stored(entities.select("kind", "entity").distinct().withColumn("turn", F.lit(0))
                   .withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.col("turn"), key)), folder, "drawn-0")
    turn = 0
    while True:
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("owner"), F.count(F.lit(1)).alias("claims"))
        real = drawn.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        taken = stored(owners.join(real, ["kind", "surrogate"], "left").where("claims > 1 or real")
                       .select("kind", "surrogate", F.when(F.col("real").isNull(), F.col("owner")).alias("owner")),
                       folder, f"taken-{turn}")
        if taken.isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        turn += 1
        again = F.col("clash").isNotNull() & ~F.col("entity").eqNullSafe(F.col("owner"))
        drawn = stored(drawn.join(taken.withColumn("clash", F.lit(True)), ["kind", "surrogate"], "left")
                       .withColumn("turn", F.when(again, F.lit(turn)).otherwise(F.col("turn")))
                       .select("kind", "entity", "turn", F.when(again, surrogate(
                           F.col("kind"), F.col("entity"), F.col("turn"), key)).otherwise(F.col("surrogate")).alias("surrogate")),
                       folder, f"drawn-{turn}")


def _written_like(mention: Column, digits: Column) -> Column:
    """``digits`` with the blanks and signs of ``mention`` between them; further ones follow at the end."""
    def place(char, at):
        before = F.length(F.regexp_replace(F.substring(mention, F.lit(1), at + 1), r"[^0-9A-Z]", ""))
        return F.when(char.rlike("[0-9A-Z]"), F.substring(digits, before, F.lit(1))).otherwise(char)
    places = F.length(F.regexp_replace(mention, r"[^0-9A-Z]", ""))
    return F.concat(F.array_join(F.transform(F.split(mention, ""), place), ""), F.substring(digits, places + 1, F.length(digits)))


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """Every row of ``docs`` with surrogates in its ``text``.

    Adds ``n_replaced``, the number of mentions replaced; a column of that
    name is replaced.  Texts without personal data, also null and empty ones,
    stay as they are.  Repeated texts get the same surrogates.  The same
    ``key`` gives the same surrogates in every run over the same data.

    Only mentions are shuffled to assign surrogates; texts without any are
    not moved at all.
    """
    folder = new_folder(spark, "surrogates")
    kept = [c for c in docs.columns if c.lower() != "n_replaced"]
    pattern = F.lit(ANY)
    # What every match holds is quick to look for; only texts with it are searched.
    likely = F.col("text").rlike("[0-9@=:]") | F.col("text").rlike(KINDS["person"])
    marked = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(
        F.when(likely, F.regexp_extract_all("text", pattern, F.lit(0))), F.array().cast("array<string>")).alias("_found"))
    texts = stored(marked.where(F.size("_found") > 0).select(F.sha2("text", 256).alias("_text"), "_found").distinct(),
                   folder, "mentions")
    mentions = (texts.select("_text", F.explode("_found").alias("mention")).distinct()
                .withColumn("kind", kind_of(F.col("mention")))
                .withColumn("entity", entity_of(F.col("kind"), F.col("mention"))))
    mentions = stored(mentions, folder, "entities")
    names = assign_surrogates(mentions, key, folder)
    written = F.when(F.col("kind").isin("card", "phone", "national_id", "iban"),
                     _written_like(F.col("mention"), F.col("surrogate"))).otherwise(F.col("surrogate"))
    by_text = stored(mentions.join(names, ["kind", "entity"]).groupBy("_text").agg(
        F.map_from_entries(F.collect_list(F.struct("mention", written.alias("written")))).alias("_names")), folder, "names")

    between = F.split("text", ANY, -1)
    filled = F.array_join(F.transform(between, lambda piece, i: F.concat(piece, F.coalesce(
        F.element_at("_names", F.get("_found", i)), F.lit("")))), "")
    column = lambda c: F.col(f"`{c}`")
    changed = (marked.where(F.size("_found") > 0).withColumn("_text", F.sha2("text", 256)).join(by_text, "_text")
               .select(*[filled.alias(c) if c.lower() == "text" else column(c) for c in kept],
                       F.size("_found").cast("long").alias("n_replaced")))
    same = marked.where(F.size("_found") == 0).select(*map(column, kept), F.lit(0).cast("long").alias("n_replaced"))
    return changed.union(same)
