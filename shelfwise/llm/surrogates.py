"""Surrogates for personal data in texts.

E-mail addresses, phone numbers, card and account numbers, social security
numbers, IP addresses and titled names are replaced by invented ones of the
same type: digits keep their layout, names keep title, gender and script.  A
surrogate follows from a secret key and the entity alone, so an entity reads
the same wherever it occurs and however it is punctuated.  The entities of the
whole corpus are checked against each other: where two would share a
surrogate, or one would get another's real value, the later one draws again.

Everything is built-in Spark expressions.  Texts are shuffled only if some
entity had to draw again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.expressions import once
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
TITLES = {
    "male": ["Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr", "Sir", "Господин", "Κύριος", "Κος"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Lady", "Госпожа", "Κυρία", "Κα"],
    "either": ["Dr", "Prof", "Professor", "Доктор", "Δρ"],
}
ANY_TITLE = "|".join(spelling for titles in TITLES.values() for t in titles for spelling in (t, t.upper()))
# An initial, or a word that begins with a capital and may hold more of them, hyphens and apostrophes.
NAME_PART = r"(?:\p{Lu}\.(?:-?\p{Lu}\.)*|\p{Lu}\p{L}*(?:['’-]\p{L}+)*(?!\p{L}))"
HEX_GROUP = "[0-9A-Fa-f]{1,4}"
SURROGATE_KEY = "corpus"  # jobs on real data pass a secret of their own
# What each kind of entity looks like, in order of precedence.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})+",
    "ip": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)",
    "ipv6": rf"(?<![\w:.])(?={HEX_GROUP}:)(?=[\dA-Fa-f:]{{0,39}}\d)(?:(?:{HEX_GROUP}:){{7}}{HEX_GROUP}|(?:{HEX_GROUP}:){{1,6}}(?::{HEX_GROUP}){{1,6}})(?![\w:])",
    # International numbers; (555) 123-4567, also after a national 8; 555 123 4567; and groups that begin with 0.
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:8 ?)?\(\d{3}\) ?\d{3}[ .-](?:\d{4}|\d{2}[ .-]\d{2})"
             r"|(?<!\d[ .-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![ .-]\d)|(?<!\d[ .-])0\d{1,3}(?: \d{2,4}){2,4})(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d{4}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?:\d{11,30}|[A-Z]{4}\d{7,26}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
    "name": rf"(?<!\p{{L}})(?=[{''.join(sorted({t[0] for titles in TITLES.values() for t in titles}))}])(?:{ANY_TITLE})\.? {NAME_PART}(?: {NAME_PART}){{0,3}}",
}
ANY = "|".join(PATTERNS.values())
GIVEN = {
    ("latin", "male"): ["Adam", "Boris", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Marco", "Victor"],
    ("latin", "female"): ["Ada", "Bella", "Clara", "Diana", "Emma", "Flora", "Hanna", "Irene", "Julia", "Laura", "Maria", "Vera"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Олег", "Павел", "Роман"],
    ("cyrillic", "female"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Ирина", "Лариса", "Мария", "Нина", "Ольга", "Софья"],
}
GIVEN |= {
    ("greek", "male"): ["Άγγελος", "Βασίλης", "Γιώργος", "Δημήτρης", "Κώστας", "Λευτέρης", "Μάριος", "Νίκος", "Πέτρος", "Σπύρος", "Τάσος", "Φώτης"],
    ("greek", "female"): ["Άννα", "Βάσω", "Γεωργία", "Δήμητρα", "Ελένη", "Ζωή", "Κατερίνα", "Μαρία", "Νίκη", "Σοφία", "Φωτεινή", "Χαρά"],
}
SYLLABLES = {
    "latin": ["ba", "be", "bo", "da", "de", "do", "ga", "ka", "ke", "ko", "la", "le", "lo", "ma", "me", "mo", "na", "ne", "no",
              "pa", "ra", "re", "ro", "sa", "se", "so", "ta", "te", "to", "va", "ve", "vo"],
    "cyrillic": ["ба", "бе", "бо", "да", "де", "до", "га", "ка", "ке", "ко", "ла", "ле", "ло", "ма", "ме", "мо", "на", "не", "но",
                 "па", "ра", "ре", "ро", "са", "се", "со", "та", "те", "то", "ва", "ве", "во"],
    "greek": ["βα", "βε", "βο", "δα", "δε", "δο", "γα", "κα", "κε", "κο", "λα", "λε", "λο", "μα", "με", "μο", "να", "νε", "νο",
              "πα", "ρα", "ρε", "ρο", "σα", "σε", "σο", "τα", "τε", "το", "φα", "φε", "φο"],
}
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def identity_of(entity: Column) -> Column:
    """What makes an entity the same however it is written: its letters and digits, in lower case but for numbers with letters."""
    return F.when(entity.contains("@"), F.lower(entity)).when(
        entity.rlike(r"\A[\d.]+\z"), entity).when(
        entity.rlike(r"\d"), F.regexp_replace(entity, r"[^\p{L}\d]", "")).otherwise(
        F.lower(F.regexp_replace(entity, r"\A\p{L}+\.? ", "")))


def _draw(digest: Column, i: Column | int, below: int) -> Column:
    """The ``i``-th number below ``below`` of a hexadecimal digest (two digits each, used in a circle)."""
    at = (i if isinstance(i, Column) else F.lit(i)) % 32 * 2 + 1
    return (F.conv(F.substring(digest, at, F.lit(2)), 16, 10).cast("int") % below).cast("int")


def _pick(values: list[str], at: Column) -> Column:
    return F.element_at(F.lit(values), at + 1)


def surrogate_of(entity: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an entity as written; ``attempt`` counts its earlier draws that clashed."""
    known = F.struct(entity.alias("entity"), identity_of(entity).alias("identity"), attempt.alias("attempt"))
    hashed = lambda *values: F.sha2(F.concat_ws("|", F.lit(key), *values), 256)
    return once(known, lambda e: once(hashed(e["identity"], e["attempt"].cast("string")), lambda digest: (
        F.when(e["entity"].contains("@"), _email(e["entity"], digest))
        .when(e["entity"].rlike(rf"\A{PATTERNS['ip']}\z"), F.concat_ws(
            ".", (_draw(digest, 0, 223) + 1).cast("string"), *[_draw(digest, i, 256).cast("string") for i in (1, 2, 3)]))
        .when(e["entity"].rlike(r"\d"), _respelt(e["entity"], digest))
        .otherwise(_name(e, digest, hashed)))))


def _respelt(entity: Column, digest: Column) -> Column:
    """Other digits and letters in the same layout."""
    letters = F.when(entity.contains(":"), 6).otherwise(26)  # IPv6 addresses hold a to f

    def character(ch: Column, i: Column) -> Column:
        # Letters and digits are counted without the punctuation between them.
        place = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"[^\p{L}\d]", ""))
        # Country codes, the national 8 and the network digit of cards stay.
        kept = lambda at: (entity.rlike(r"\A(?:\+|\d{4}[ -]?\d{4}[ -]?\d{4}|\d{4}[ -]\d{6}|8 ?\()") & (at == 1)) | (
            entity.rlike(r"\A[A-Z]{2}\d{2}") & (at <= 2))
        return once(place, lambda at: F.when(kept(at), ch).when(ch.rlike(r"\d"), _draw(digest, at, 10).cast("string"))
                    .when(ch.rlike(r"\p{Lu}"), _pick(list(LETTERS.upper()), _draw(digest, at, 26) % letters))
                    .when(ch.rlike(r"\p{L}"), _pick(list(LETTERS), _draw(digest, at, 26) % letters)).otherwise(ch))

    return F.array_join(F.transform(F.split(entity, ""), character), "")


def _email(entity: Column, digest: Column) -> Column:
    return F.concat(_respelt(F.lower(F.substring_index(entity, "@", 1)), digest), F.lit("@"),
                    *[_pick(list(LETTERS), _draw(digest, 20 + i, 26)) for i in range(6)], F.lit(".example.org"))


def _name(e: Column, digest: Column, hashed: Callable[..., Column]) -> Column:
    """A name with the title, gender, script and capitals of ``e``; equal surnames stay equal."""
    entity, attempt, words = e["entity"], e["attempt"], F.split(e["identity"], " ")
    title = F.regexp_extract(entity, r"\A\p{L}+\.? ", 0)
    titled = lambda gender: title.rlike(rf"(?i)\A(?:{'|'.join(TITLES[gender])})[. ]")
    by_script = lambda values: F.when(entity.rlike(r"\p{IsCyrillic}"), F.lit(values["cyrillic"])).when(
        entity.rlike(r"\p{IsGreek}"), F.lit(values["greek"])).otherwise(F.lit(values["latin"]))
    female = titled("female") | (titled("either") & (_draw(digest, 1, 2) == 0))
    given = {gender: by_script({s: names for (s, g), names in GIVEN.items() if g == gender}) for gender in ("male", "female")}
    surname = F.element_at(words, -1)
    # A surname by itself draws again when it clashes; after given names these do.
    source = F.when((F.size(words) > 1) | (attempt == 0), hashed(surname)).otherwise(hashed(surname, attempt.cast("string")))
    parts = F.struct(by_script(SYLLABLES).alias("syllables"), F.when(female, given["female"]).otherwise(given["male"]).alias("given"),
                     source.alias("source"), F.element_at(words, 1).contains(".").alias("initial"), (F.size(words) > 1).alias("full"))

    def written(p: Column) -> Column:
        spell = lambda source, places: F.initcap(F.concat(*[F.element_at(p["syllables"], _draw(source, i, 32) + 1) for i in places]))
        last = spell(p["source"], range(5))
        first = F.element_at(p["given"], _draw(digest, 0, 12) + 1)
        first = F.when(p["initial"], F.concat(F.substring(first, 1, 1), F.lit("."))).otherwise(first)
        # Draws beyond the list of given names add a second one.
        return F.when(p["full"], F.concat_ws(" ", first, F.when(attempt > 0, spell(digest, (5, 6))), last)).otherwise(last)

    capitals = (entity == F.upper(entity)) & entity.rlike(r" \p{L}{2}")
    return F.concat(title, once(once(parts, written), lambda name: F.when(capitals, F.upper(name)).otherwise(name)))


def entities_of(text: Column) -> Column:
    """All entities of a text in order, as written."""
    return F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))


def redrawn_entities(entities: DataFrame, key: str) -> DataFrame:
    """(identity, attempt) of the entities whose first surrogate clashes.

    ``entities`` has one row per ``identity`` with one way of writing it in
    ``entity``.  Rounds go on until all surrogates differ from each other and
    from every real entity.
    """
    drawn = entities.withColumn("attempt", F.lit(0))
    left = None
    while True:
        drawn = materialize(drawn.withColumn("surrogate", identity_of(surrogate_of(F.col("entity"), key, F.col("attempt")))),
                            "surrogates")
        owner = drawn.groupBy("surrogate").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("attempt", "identity")).alias("first")).where("n > 1")
        shared = drawn.join(owner, "surrogate").where(F.col("identity") != F.col("first.identity")).select("identity")
        real = drawn.join(entities.select(F.col("identity").alias("surrogate")), "surrogate", "left_semi").select("identity")
        clashing = materialize(shared.union(real).distinct(), "clashes")
        count = clashing.count()
        if not count:
            return drawn.where("attempt > 0").select("identity", "attempt")
        if left is not None and drawn.agg(F.max("attempt")).first()[0] > 200 and count >= left:
            raise ValueError(f"{count} entities have no free surrogate left in their format")
        left = count
        drawn = drawn.drop("surrogate").join(clashing.withColumn("again", F.lit(1)), "identity", "left").select(
            "identity", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of them in ``replaced``.

    Null texts stay null, texts without entities stay as they are.  A column
    of ``docs`` named ``replaced`` is overwritten, other columns are kept.
    """
    found = docs.select(F.explode(entities_of(F.col("text"))).alias("entity"))
    entities = materialize(found.groupBy(identity_of(F.col("entity")).alias("identity"))
                           .agg(F.min("entity").alias("entity")), "entities")
    redrawn = redrawn_entities(entities, key)
    if redrawn.isEmpty():
        texts, attempt = docs, lambda entity: F.lit(0)
    else:
        # Texts with such an entity get a map from it to its draw.
        draws = (docs.select(F.md5("text").alias("_text_key"), F.explode(entities_of(F.col("text"))).alias("entity"))
                 .select("_text_key", identity_of(F.col("entity")).alias("identity")).distinct().join(redrawn, "identity")
                 .groupBy("_text_key").agg(F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("_draws")))
        texts = docs.withColumn("_text_key", F.md5("text")).join(draws, "_text_key", "left")
        attempt = lambda entity: F.coalesce(F.try_element_at("_draws", identity_of(entity)), F.lit(0))
    gaps = F.split("text", ANY, -1)
    replaced = F.concat(F.element_at(gaps, 1), F.array_join(F.transform(
        "_entities", lambda e, i: F.concat(surrogate_of(e, key, attempt(e)), F.element_at(gaps, i + 2))), ""))
    return (texts.withColumn("_entities", entities_of(F.col("text")))
            .withColumn("text", F.when(F.size("_entities") > 0, replaced).otherwise(F.col("text")))
            .withColumn("replaced", F.coalesce(F.size("_entities"), F.lit(0)))
            .select(*[c for c in docs.columns if c != "replaced"], "replaced"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = SURROGATE_KEY) -> DataFrame:
    """(doc_id, text, replaced) for every document."""
    return replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
