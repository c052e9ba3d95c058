"""Personal data: spans to redact, from fixed formats and from a learned classifier.

**Fixed formats.** E-mail and IP addresses, card numbers (12 to 19 digits with a valid
check digit) and phone numbers with a country code are found by pattern, leftmost
first and without overlap within a kind. These spans always count.

**Learned.** People also write such data in ways that no strict format covers:
"jo at example dot org", "call 555-0142-77", a card number with dots, or an address
of the newer internet protocol. Generous generators propose spans,
which may overlap. Gradient-boosted trees judge each one by its format (digits,
groups, separators, length) and by the words before it. A kind's threshold is the
lowest one that reaches the wanted precision on labelled candidates with other
words around them than those the trees have seen. What passes is added where it doesn't overlap a better span.

The trees are trained on labelled phrases made from templates (`EXAMPLES`), or on
phrases that the caller passes, and become one expression. All work on documents
happens within a row and in the JVM; nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.common import documents, hash_share

# A match can only begin where no longer one could: at the start of a run of its characters, or right after the match
# before it (\G). Quantifiers that never give back keep long runs linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

#: What the generators propose, by kind.
DOT = r"\s?(?:\(dot\)|\[dot\]|\[\.\]|\bdot\b|\.)\s?"
LOOSE = {
    "email": rf"(?i)\b[a-z0-9._%+-]{{1,64}}+\s?(?:\(at\)|\[at\]|\bat\b|@)\s?[a-z0-9-]{{1,63}}(?:{DOT}[a-z0-9-]{{1,63}}){{1,4}}",
    "ip": rf"(?i)(?<![0-9a-z:.])(?:(?:[0-9a-f]{{1,4}}:){{7}}[0-9a-f]{{1,4}}|(?:[0-9a-f]{{1,4}}:){{1,6}}(?::[0-9a-f]{{1,4}}){{1,6}}|[0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}})(?![0-9a-z:])",
    "card": r"(?<![0-9.-])[0-9]{4}(?:(?:[\x20./_-]{1,3}[0-9]{4}){2}[\x20./_-]{1,3}[0-9]{1,7}|[\x20./_-]{1,3}[0-9]{6}[\x20./_-]{1,3}[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9.+-])(?:[0-9]{7,15}|\(?[0-9]{1,5}(?:(?:\)[\x20./-]{0,2}|[\x20./-]{1,2}\(?)[0-9]{2,6}){1,4})(?![0-9])",
}
BEFORE = 24
CONTEXT = r"(?i)\b(?:phones?|tel|telephone|mobile|cell|fax|call|text|ring|dial|number|whatsapp|e-?mail|mail|write|contact|reach|send|reply|forward|address|card|visa|paid|pay|server|host|login|ip)\b"
OTHER_CONTEXT = r"(?i)\b(?:order|invoice|version|page|pages|isbn|no|part|ref|item|score|years?|from|between|meet|sits?|stays?|look|visit|site|web|online|account|case|ticket|serial|total|about|time|section)\b"
#: Words before "at" that are nobody's mailbox.
COMMON = r"(?i)^(?:us|me|him|her|them|it|you|we|is|are|was|be|not|and|or|look|meet|stay|stays|sits?|arrives?|works?|lives?|online|available)\b"

#: Made-up phrases by kind: forms of personal data, words before them, forms that only look alike, and words before anything
#: else. # is a random digit, @ a random letter, ~ a random hexadecimal digit, and % a digit that makes a card number valid
#: (or, in what only looks like one, invalid).
EXAMPLES = {
    "phone": (
        ["###-###-####", "(###) ###-####", "### ### ####", "0### ######", "###.###.####", "###-####", "(0##) #### ####", "## ## ## ## ##", "1-###-###-####", "1 (###) ###-####", "(###)###-####", "##########", "0##########", "#######"],
        ["call ", "phone: ", "tel ", "my mobile is ", "text me at ", "contact ", "fax ", "reach her on ", "my number: ", "the number is ", "dial ", "ring us on ", "whatsapp ", "phone number ", "cell: ", "call me on ", "or by phone, "],
        ["19##-20##", "978-#-##-######-#", "####-##", "20##-##-##", "##.##.##", "#-##-20##", "#.##", "## ###", "##-##", "####.####.####.####", "####/####/####/####", "#.## percent", "# ### times", "##.## ##.##"],
        ["order ", "invoice ", "between ", "isbn ", "on ", "version ", "pages ", "a total of ", "score ", "part no ", "the ", "figures ", "item ", "ref ", "account ", "about ", "case ", "ticket ", "serial "],
    ),
    "email": (
        ["@@@@@ at @@@@@@ dot com", "@@@.@@@@(at)@@@@@.org", "@@@@@ [at] @@@@ [dot] net", "@@@@@## (at) @@@@@@ (dot) com", "@@@@ at @@@@@.com", "@@@@@@@_@@ at @@@@@ dot co dot uk", "@@@@@@ AT @@@@@ DOT com"],
        ["mail ", "write to ", "e-mail ", "contact ", "reach me: ", "send it to ", "reply to ", "forward it to ", "my address is ", "email: ", "just write ", "questions? mail ", "to ", "by ", ""],
        ["us at @@@@@@ dot com", "us at @@@@@.com", "it at @@@@@@.com", "me at @@@@@. @@@@", "look at @@@@@ dot @@@@", "meet at @@@@@. @@@", "sits at @@@@ . @@@@@@", "stays at @@@.@@@", "is at @@@@@@. @@@@", "them at @@@@ dot org"],
        ["we ", "visit ", "find ", "the site, ", "see ", "she ", "order ", "read more about ", "buy "],
    ),
    "card": (
        ["####.####.####.###%", "####/####/####/###%", "#### - #### - #### - ###%", "####  ####  ####  ###%", "#### ###### ####%", "####.######.####%", "####_####_####_###%"],
        ["card ", "visa ", "paid with ", "my card number is ", "charge it to ", "pay by card: ", "card no. "],
        ["####.####.####.###%", "####/####/####/###%", "#### - #### - #### - ###%", "####_####_####_###%"],
        ["part no ", "serial ", "ref ", "order ", "case ", "the "],
    ),
    "ip": (
        ["20~~:~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~", "fe80::~~~~:~~~~:~~~~:~~~~", "2a0~:~~~~:~~~::~~", "1## dot 1## dot ## dot ##", "1##[.]##[.]##[.]1##", "10 . ## . ## . 1##"],
        ["server ", "from host ", "login from ", "ip ", "ip address: ", "connected to "],
        ["##::##", "#::#", "# . # . # . #", "#. #. #. #"],
        ["section ", "time ", "score ", "version ", "items ", "std"],
    ),
}
#: Made-up phrases the trees learn from, and the share of word groups kept for the thresholds with all their phrases.
PHRASES, CALIBRATION = 8000, 0.3
PRECISION = 0.97
FEATURES = (
    "is_phone", "is_card", "is_ip", "digits", "groups", "longest_group", "shortest_group", "letters", "separators", "words_at", "brackets", "last_group",
    "common_word", "valid_card", "good_context", "other_context", "length",
)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, found), in code points from 0, end exclusive.

    The text between the matches gives their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, one: F.struct(gap.alias("gap"), one.alias("found")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda state: state["spans"])).otherwise(start["spans"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the fixed formats, by kind."""
    small = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)?"
    valid = {
        "email": lambda one: F.lit(True),
        "ip": lambda one: one.rlike(rf"^{small}(?:\.{small}){{3}}$"),
        "card": lambda one: F.length(_digits(one)).between(12, 19) & F.call_function("luhn_check", _digits(one)),
        "phone": lambda one: F.length(_digits(one)).between(9, 15),
    }
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
    return {kind: F.filter(matches(text, patterns[kind]), lambda span: valid[kind](span["found"])) for kind in KINDS}


def features(kind: Column, found: Column, before: Column) -> dict[str, Column]:
    """What the trees see of a candidate."""
    groups = F.filter(F.split(found, "[^0-9]+"), lambda g: g != "")
    sizes = F.transform(groups, lambda g: F.length(g))
    count = lambda pattern: F.size(F.split(found, pattern, -1)) - 1
    digits = _digits(found)
    values = (
        kind == "phone",
        kind == "card",
        kind == "ip",
        F.length(_digits(found)),
        F.size(groups),
        F.coalesce(F.array_max(sizes), F.lit(0)),
        F.coalesce(F.array_min(sizes), F.lit(0)),
        count("[A-Za-z]"),
        count(r"[\x20./-]"),
        count(r"(?i)\b(?:at|dot)\b"),
        count(r"[(\[]"),
        F.coalesce(F.get(sizes, F.size(sizes) - 1), F.lit(0)),
        found.rlike(COMMON),
        F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        before.rlike(CONTEXT),
        before.rlike(OTHER_CONTEXT),
        F.length(found),
    )
    return {name: value.cast("double") for name, value in zip(FEATURES, values)}


def example_phrases(spark: SparkSession, phrases: int = PHRASES) -> DataFrame:
    """Made-up labelled phrases (``kind, phrase, label``), with the words before the data as ``template``."""
    draw = lambda seed: hash_share(seed, F.col("id"))
    one_of = lambda choices, seed: F.get(choices, F.floor(draw(seed) * F.size(choices)).cast("int"))
    texts = lambda some: F.array(*map(F.lit, some))
    known = [F.struct(F.lit(kind).alias("kind"), *(texts(some).alias(name) for name, some in zip(("forms", "leads", "others", "other_leads"), lists))) for kind, lists in EXAMPLES.items()]
    label = draw(10) < 0.5
    lead = F.when(label | (draw(11) < 0.3), one_of(F.col("one.leads"), 12)).otherwise(one_of(F.col("one.other_leads"), 13))
    # What isn't personal data has the form of something else, or other words before it.
    own_form = label | (F.exists("one.other_leads", lambda other: other == F.col("lead")) & (F.col("one.kind") == "phone") & (draw(14) < 0.5))
    form = F.when(own_form, one_of(F.col("one.forms"), 15)).otherwise(one_of(F.col("one.others"), 16))
    made = spark.range(phrases).select("id", F.get(F.array(*known), (F.col("id") % len(known)).cast("int")).alias("one")).withColumn("lead", lead).withColumn("form", form)

    def sign(one: Column, i: Column) -> Column:
        drawn = hash_share(5, F.col("id"), i)
        letter = lambda letters: F.substring(F.lit(letters), (drawn * len(letters)).cast("int") + 1, F.lit(1))
        return F.when(one == "#", letter("0123456789")).when(one == "@", letter("abcdefghijklmnopqrstuvwxyz")).when(one == "~", letter("0123456789abcdef")).otherwise(one)

    drawn = made.select("one.kind", label.cast("double").alias("label"), "lead", F.array_join(F.transform(F.split("form", ""), sign), "").alias("data"))
    valid = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda digit: F.call_function("luhn_check", F.concat(_digits(F.col("data")), digit.cast("string"))))
    check = F.pmod(F.get(valid, F.lit(0)) + F.when(F.col("label") == 1, 0).otherwise(3), F.lit(10)).cast("string")
    data = F.when(F.col("kind") == "card", F.replace(F.col("data"), F.lit("%"), check)).otherwise(F.col("data"))
    return drawn.select("kind", F.concat("lead", data).alias("phrase"), "label", F.col("lead").alias("template"))


class Judge:
    """Boosted trees as an expression, and a threshold for each kind."""

    def __init__(self, trees: list[tuple[float, object]], thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    @classmethod
    def learn(cls, phrases: DataFrame, precision: float = PRECISION) -> Judge:
        """Learn from labelled phrases (``kind, phrase, label``), a bounded table.

        Phrases with the same ``template`` serve either the trees or the thresholds.
        """
        template = "template" if "template" in phrases.columns else "phrase"
        spans = reduce(lambda a, b: a.when(F.col("kind") == b, matches(F.col("phrase"), LOOSE[b])), LOOSE, F)
        proposed = phrases.select("kind", "label", "phrase", F.col(template).alias("template"), F.explode(spans).alias("span"))
        seen = proposed.select(
            "kind", "label", hash_share(6, "template").alias("share"),
            *(c.alias(name) for name, c in features(F.col("kind"), F.col("span.found"), F.left("phrase", F.col("span.start"))).items()),
        )
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen).coalesce(1).cache()
        model = GBTClassifier(maxIter=16, maxDepth=4, stepSize=0.3, seed=1).fit(rows.where(F.col("share") >= CALIBRATION))
        unseen = model.transform(rows.where(F.col("share") < CALIBRATION))
        scored = unseen.select("kind", "label", vector_to_array("probability")[1].alias("score")).collect()
        rows.unpersist()
        thresholds = {}
        for kind in LOOSE:
            own = sorted(((row["score"], row["label"]) for row in scored if row["kind"] == kind), reverse=True)
            right = 0
            for i, (score, label) in enumerate(own, 1):
                right += label
                if right / i >= precision and (i == len(own) or own[i][0] < score):
                    thresholds[kind] = score - 1e-6
        trees = [(weight, tree._java_obj.rootNode()) for weight, tree in zip(model.treeWeights, model.trees)]
        return cls([(weight, cls._branch(node)) for weight, node in trees], thresholds)

    @staticmethod
    def _branch(node) -> float | tuple:
        if node.getClass().getSimpleName() == "LeafNode":
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), Judge._branch(node.leftChild()), Judge._branch(node.rightChild())

    def score(self, kind: Column, found: Column, before: Column) -> Column:
        """Probability that a candidate is personal data."""
        values = list(features(kind, found, before).values())

        def column(branch) -> Column:
            if isinstance(branch, float):
                return F.lit(branch)
            feature, limit, left, right = branch
            return F.when(seen[feature] <= limit, column(left)).otherwise(column(right))

        def margin(row: Column) -> Column:
            nonlocal seen
            seen = [row[name] for name in FEATURES]
            return sum((F.lit(weight) * column(branch) for weight, branch in self.trees), F.lit(0.0))

        seen: list[Column] = []
        once = F.array(F.struct(*(value.alias(name) for name, value in zip(FEATURES, values))))
        return 1 / (1 + F.exp(-2 * F.transform(once, margin)[0]))


def learned_spans(text: Column, base: Column, judge: Judge) -> Column:
    """Candidates that the judge accepts and that overlap neither `base` nor a better one."""
    accepted = []
    for kind, pattern in LOOSE.items():
        if kind not in judge.thresholds:
            continue
        scored = F.transform(
            matches(text, pattern),
            lambda s: F.struct(
                (-judge.score(F.lit(kind), s["found"], F.substring(text, F.greatest(s["start"] - BEFORE, F.lit(0)) + 1, F.least(s["start"], F.lit(BEFORE))))).alias("order"),
                s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            ),
        )
        accepted.append(F.filter(scored, lambda s: -s["order"] >= judge.thresholds[kind]))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    if not accepted:
        return none

    def add(kept: Column, one: Column) -> Column:
        clash = F.exists(F.concat(base, kept), lambda other: (other["start"] < one["end"]) & (one["start"] < other["end"]))
        return F.when(clash, kept).otherwise(F.array_append(kept, F.struct(one["start"], one["end"], one["kind"])))

    return F.aggregate(F.array_sort(F.concat(*accepted)), none, add)


def with_personal_data(docs: DataFrame, judge: Judge) -> DataFrame:
    """`docs` with ``base_spans`` and ``spans``: arrays of (start, end, kind) in order of place.

    A null text counts as empty. Columns that already have these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    order = {kind: i for i, kind in enumerate(KINDS)}
    found = base_spans(text)
    placed = [F.transform(found[kind], lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))) for kind in KINDS]
    plain = lambda spans: F.transform(F.array_sort(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    based = docs.withColumn("base_spans", plain(F.concat(*placed)))
    ranked = F.transform(F.concat("base_spans", learned_spans(text, F.col("base_spans"), judge)), lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return based.withColumn("spans", plain(ranked))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = with_personal_data(documents(spark, tables_dir).select("doc_id", "text"), Judge.learn(example_phrases(spark)))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(F.col("base_spans")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
