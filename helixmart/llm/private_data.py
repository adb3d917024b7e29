"""Find and hide personal data, and words that give it away.

Four kinds of values are found by their form.  A word anywhere in a document gives
such a value away if the two keep meeting: by how much a document that holds the
word tells about holding the value, as a share of all there is to tell (pointwise
mutual information over the value's own information).  Values of one owner count
together: addresses with the same name part, numbers with the same digits.  Equal
texts count once.  Words above a threshold
are hidden as well, in the documents that hold the value.  All of it runs as
DataFrame expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.llm.native import let
from helixmart.operators.joins import maybe_broadcast
from helixmart.session import cut_lineage

# The forms: possessive, and begun only where a run of their characters begins, so that no text takes
# longer than its length.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
_TO_255 = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Share of a value's information that a word may give away.
MAX_DISCLOSURE = 0.5
#: A word and an owner must meet in so many texts that aren't edited copies of each other, and these
#: be so large a share of the texts where they meet.
MIN_TEXTS, MIN_TEXT_SHARE = 3, 0.7
#: Words in a row by which edited copies of a text are known.
COPY_WORDS = 5

SPAN = "struct<kind: string, start: int, end: int>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^(?:{_TO_255}\.){{3}}{_TO_255}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def places(text: Column, form: Column) -> Column:
    """All matches of ``form`` in ``text``: value, start, end (code points), and the text before and after."""
    def walk(parts: Column) -> Column:
        values, between = parts["values"], parts["between"]
        start = F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<struct<value: string, start: int, end: int, before: string, after: string>>").alias("found"))

        def step(sofar: Column, value: Column) -> Column:
            nth = F.size(sofar["found"])
            begin = sofar["at"] + F.length(F.get(between, nth))
            end = begin + F.length(value)
            found = F.struct(value.alias("value"), begin.alias("start"), end.alias("end"),
                             F.get(between, nth).alias("before"), F.get(between, nth + 1).alias("after"))
            return F.struct(end.alias("at"), F.concat(sofar["found"], F.array(found)).alias("found"))

        return F.aggregate(values, start, step, lambda sofar: sofar["found"])

    return let(F.struct(F.regexp_extract_all(text, form, F.lit(0)).alias("values"),
                        F.split(text, form).alias("between")), walk)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: F.length(word) >= 3)


def _owner(kind: str, value: Column) -> Column:
    """What all values of one owner have in common."""
    return {
        "email": F.regexp_replace(F.lower(value), r"(?<=[^+])\+[^@]*+@.*|@.*", ""),
        "ip": value,
        "card": F.regexp_replace(value, "[^0-9]", ""),
        "phone": F.regexp_replace(value, "[^0-9]", ""),
    }[kind]


def _origin(words: Column) -> Column:
    """The least hash of some words in a row: mostly the same for edited copies of a text, else different."""
    return F.array_min(F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, F.lit(COPY_WORDS)))))


def mark_values(docs: DataFrame) -> DataFrame:
    """Add ``values`` to ``docs``: an array of kind, owner, start and end, by kind and start."""
    text = F.coalesce("text", F.lit(""))

    def of_kind(kind: str, form: str) -> Column:
        found = F.filter(places(text, F.lit(form)), lambda x: _valid(kind, x["value"]))
        return F.transform(found, lambda x: F.struct(
            F.lit(kind).alias("kind"), F.concat(F.lit(f"{kind}:"), _owner(kind, x["value"])).alias("owner"),
            x["start"].alias("start"), x["end"].alias("end")))

    return docs.withColumn("values", F.concat(*(of_kind(*item) for item in FORMS.items())))


def disclosing_terms(marked: DataFrame, docs: DataFrame) -> DataFrame:
    """owner and term: the words that give away an owner's values, from all ``docs`` and those ``marked`` with values.

    ``marked`` must be materialized and have a text wherever it has values.
    """
    free = F.regexp_replace("text", FORMS["email"], " ")
    held = marked.select(F.array_distinct("values.owner").alias("owners"), F.xxhash64("text").alias("same"),
                         _words(free).alias("words"))
    held = held.select("owners", "same", _origin(F.col("words")).alias("origin"), F.array_distinct("words").alias("words"))
    of_owner = cut_lineage(held.select(F.explode("owners").alias("owner"), "same", "origin").groupBy("owner")
                           .agg(F.count_distinct("same").alias("n_owner"), F.count_distinct("origin").alias("origins"))
                           .where(F.col("origins") >= MIN_TEXTS).drop("origins"))
    together = (held.select(F.explode("owners").alias("owner"), "same", "origin", "words")
                .join(maybe_broadcast(of_owner.select("owner")), "owner", "left_semi")
                .select("owner", "same", "origin", F.explode("words").alias("term")).groupBy("owner", "term")
                .agg(F.count_distinct("same").alias("n_both"), F.count_distinct("origin").alias("origins"))
                .where((F.col("origins") >= MIN_TEXTS) & (F.col("origins") >= MIN_TEXT_SHARE * F.col("n_both"))))
    together = cut_lineage(together)
    terms = maybe_broadcast(together.select("term").distinct())
    of_term = (docs.select(F.xxhash64("text").alias("same"), F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
               .join(terms, "term", "left_semi").groupBy("term").agg(F.count_distinct("same").alias("n_term")))
    n = F.lit(float(max(docs.select(F.xxhash64("text")).distinct().count(), 2)))
    by_chance = F.col("n_owner") * F.col("n_term") / n
    told = F.log(F.col("n_both") / by_chance)
    # Chernoff's bound: as many meetings by chance are rarer than one in n * n.
    sure = F.col("n_both") * (told - 1) + by_chance > 2 * F.log(n)
    return (together.join(of_owner, "owner").join(of_term, "term")
            .where(sure & (told > MAX_DISCLOSURE * F.log(n / F.col("n_owner")))).select("owner", "term"))


def find_spans(marked: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace the ``values`` of ``marked`` rows by ``spans``: kind, start and end of values and of terms.

    ``marked`` must be materialized and have a text wherever it has values.
    """
    marked = marked.withColumn("row_number", F.monotonically_increasing_id())
    of_row = (marked.select("row_number", F.explode(F.array_distinct("values.owner")).alias("owner"))
              .join(maybe_broadcast(terms), "owner").groupBy("row_number").agg(F.collect_set("term").alias("terms")))
    form = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    free = F.filter(places(F.col("text"), form), lambda x: ~F.exists(
        "values", lambda v: (v["start"] < x["end"]) & (x["start"] < v["end"])))

    def spans(found: Column, kind: Column | None = None) -> Column:
        return F.transform(found, lambda x: F.struct((x["kind"] if kind is None else kind).alias("kind"),
                                                     x["start"].alias("start"), x["end"].alias("end")))

    none = F.array().cast(f"array<{SPAN}>")
    return (marked.join(of_row, "row_number", "left")
            .withColumn("spans", F.concat(spans(F.col("values")), F.when(
                F.col("terms").isNotNull(), spans(free, F.lit(TERM))).otherwise(none)))
            .drop("row_number", "terms", "values"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; spans that overlap become one."""
    def merged(ordered: Column) -> Column:
        def add(sofar: Column, span: Column) -> Column:
            last = F.get(sofar, F.size(sofar) - 1)
            joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
                              last["kind"].alias("kind"))
            return F.when(span["start"] < last["end"], F.concat(
                F.slice(sofar, 1, F.size(sofar) - 1), F.array(joined))).otherwise(F.concat(sofar, F.array(span)))
        return F.aggregate(ordered, F.array().cast("array<struct<start: int, end: int, kind: string>>"), add)

    def rebuilt(found: Column) -> Column:
        parts = F.transform(found, lambda span, i: let(
            F.coalesce(F.get(found, i - 1)["end"], F.lit(0)), lambda begin: F.concat(
                F.substring(text, begin + 1, span["start"] - begin), F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        rest = F.substring(text, F.get(found, F.size(found) - 1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(parts, ""), rest)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(let(merged(ordered), rebuilt))


def sanitize_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (text and any other columns) with personal data and the words that give it away hidden.

    Only documents that hold values are written and looked at again; all others,
    null texts too, pass as they are.
    """
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    marked = mark_values(own)
    holding = cut_lineage(marked.where(F.size("values") > 0))
    found = find_spans(holding, disclosing_terms(holding, own))
    hidden = found.select(F.col("row").withField("text", redact(F.col("text"), F.col("spans"))).alias("row"))
    return marked.where(F.size("values") == 0).select("row").unionByName(hidden).select("row.*")


def report_spans(docs: DataFrame) -> DataFrame:
    """What is found in each of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, the number of values of each kind, ``base_sha256`` (of the
    values' spans) and all ``spans``, each as kind:start:end in code points, joined
    by commas.  A null or empty text has none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    has = F.size("values") > 0
    marked = cut_lineage(mark_values(docs).withColumn("text", F.when(has, F.col("text"))))
    found = find_spans(marked, disclosing_terms(marked.where(has), docs))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    values = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *map(count, FORMS), F.sha2(written(values), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return report_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
