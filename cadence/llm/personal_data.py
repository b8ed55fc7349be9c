"""Find and redact personal data, with Spark expressions alone.

Strict rules find addresses and numbers in their usual form.  Broad generators then
propose whatever else looks like one, or like a secret key, and boosted trees judge
each proposal by its form and its surroundings.  The trees learn from examples whose
label is known because they were made: confirmed values rewritten in forms that the
strict rules miss, and random keys and plain codes.  Other numbers of the texts are
examples against, unless something speaks for them.  The trees run as plain column
expressions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 20_000  # that hold a proposal, to learn from, about
PRECISION = 0.99  # of accepted proposals, on texts kept apart
TREES, DEPTH, RATE = 20, 3, 0.5

# A match starts where its first run of characters starts, or where the last match
# ended.  Stating this spares the search from trying every character of a long run.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PROPOSAL = "|".join((
    r"(?:(?<![^\s@<>\"])|\G)[^\s@<>\"]++@[^\s@<>\"]++",
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+=*+",
    r"[+(]{0,2}[0-9](?:[ ().,/-]{0,2}[0-9]){6,}+",
))
_MAY_PROPOSE = r"[0-9@]|[\[(]at[\])]"
_OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
_HINTS = r"(?i)(?:mail|contact|phone|tel|call|fax|mobile|card|visa|account|address|ip|host)[^\p{L}]*$"
_SECRET_WORD = r"(?i)(?:token|key|secret|passw(?:or)?d|pwd|credentials?|bearer)[\"']? ?[=:]{0,2} ?[\"']?$"
# Beginnings by which well-known services mark their keys.
_KEY_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "AIza")
_MARKED_KEY = f"^(?:{'|'.join(_KEY_STARTS)})[A-Za-z0-9_-]{{12,}}$"
# What stands before made examples of keys, and of codes that are none.
_BEFORE_KEYS = ('token = "', "api_key: ", "secret=", "password: ", "Authorization: Bearer ", 'access key "')
_BEFORE_CODES = ("commit ", "sha256:", 'checksum = "', "etag: ", 'id="', "see file ", "")
# What may speak for a value that the strict rules miss: a word right before it, or its grouping.
_PHONE_WORD = r"(?i)(?:phone|tel|call|fax|mobile|cell|dial)[^\p{L}]*$"
_CARD_WORD = r"(?i)(?:card|visa|mastercard|amex)[^\p{L}]*$"
_PHONE_GROUPS = r"^(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}$"
_CARD_GROUPS = r"^[0-9]{4}(?:[ .,/-]{1,2}[0-9]{4}){3}$"
_ANY_ADDRESS = r"^[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+[.,;:!?)]*$"
_FILLER = "█"
_RUN = 256  # of values summed in one go


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check used for card numbers."""
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int") * F.when((size - place) % 2 == 1, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_OCTETS)
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.when(F.length(_digits(value)).between(14, 19), luhn(_digits(value)))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _confirmed(kind: str) -> Column:
    return F.filter(kind, lambda span: _valid(kind, span["value"]))


def _confirms(kind: str, value: Column) -> Column:
    """Whether the strict rule finds something within the value."""
    return F.exists(F.regexp_extract_all(value, F.lit(_PATTERNS[kind]), F.lit(0)), lambda part: F.coalesce(_valid(kind, part), F.lit(False)))


def _evident(value: Column, before: Column) -> Column:
    """Whether number plans, check digits or the words before it speak for a value that the strict rules miss."""
    size = F.length(_digits(value))
    phone = size.between(10, 15) & (value.rlike(_PHONE_GROUPS) | before.rlike(_PHONE_WORD))
    card = _checked(value) & (value.rlike(_CARD_GROUPS) | before.rlike(_CARD_WORD))
    return F.when(value.rlike(r"@|[\[(]at[\])]"), value.rlike(_ANY_ADDRESS) | ~F.contains(value, F.lit("@"))).otherwise(phone | card | before.rlike(_SECRET_WORD) | value.rlike(_MARKED_KEY))


def _checked(value: Column) -> Column:
    """Whether the value has as many digits as a card number, and passes its check."""
    digits = _digits(value)
    return F.coalesce(F.when(F.length(digits).between(14, 19) & ~value.rlike("[A-Za-z]"), luhn(digits)), F.lit(False))


def _example(value: Column, before: Column, label: int) -> Column:
    return F.struct(value.alias("value"), before.alias("before"), F.lit(float(label)).alias("label"))


def _rewritten(value: Column, before: Column) -> Column:
    """Examples from a confirmed value, in forms that the strict rules miss.

    A phone number loses its plus, then its country code; an address spells out its
    sign; a card number gets dots.  The same card number with one digit changed is an
    example against.
    """
    local, digits = F.regexp_replace(value, r"^\+[0-9]{1,3}[ .-]+", ""), _digits(value)
    spelt = F.regexp_replace(value, "@", " [at] ")
    changed = F.concat(F.left(digits, F.length(digits) - 1), (F.right(digits, F.lit(1)).cast("int") + 1) % 10)

    def dotted(number: Column) -> Column:
        return F.regexp_replace(number, "([0-9]{4})(?=[0-9])", "$1.")

    return (
        F.when(F.contains(value, F.lit("@")), F.array(_example(spelt, before, 1), _example(F.regexp_replace(spelt, r"\.(?=[A-Za-z]+$)", " [dot] "), F.lit(""), 1)))
        .when(value.rlike(r"^\+[0-9]"), F.array(_example(F.substring(value, 2, 1000), before, 1), _example(local, before, 1), _example(local, F.lit(""), 1)))
        .when(_checked(value), F.array(_example(dotted(digits), before, 1), _example(dotted(changed), before, 0))))


def _made_keys(text: Column) -> Column:
    """Random keys where keys stand, marked keys anywhere, and examples against: such codes elsewhere, and words joined to a name."""
    def one_of(values: list[Column]) -> Column:
        return F.array(*values)[F.pmod(F.xxhash64(text, F.lit(len(values))), F.lit(len(values))).cast("int")]

    code = one_of([F.sha1(text), F.md5(text), F.sha2(text, 256), F.regexp_replace(F.base64(F.unhex(F.sha1(text))), "=", "")])
    name = F.concat(F.regexp_replace(F.left(text, F.lit(40)), "[^A-Za-z]+", "-"), F.lit("-part-2024"))
    key, other = (one_of([F.lit(words) for words in places]) for places in (_BEFORE_KEYS, _BEFORE_CODES))
    marked = F.concat(one_of([F.lit(start) for start in _KEY_STARTS]), F.upper(F.left(F.sha1(text), F.lit(16))))
    return F.array(_example(marked, key, 1), _example(marked, other, 1), _example(code, key, 1), _example(code, other, 0), _example(name, key, 0), _example(name, other, 0))


def _may_hold(text: Column, kind: str) -> Column:
    """A cheap test that most texts fail."""
    return {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}.get(kind, text.rlike("[0-9]"))


def _running_sums(values: Column) -> Column:
    """The sum before each value, in runs, so that long arrays are not copied for every value."""
    def before(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    runs = F.sequence(F.lit(0), F.greatest(F.floor((F.size(values) - 1) / _RUN).cast("int"), F.lit(0)))
    parts = F.transform(runs, lambda k: F.slice(values, k * _RUN + 1, F.lit(_RUN)))
    totals = before(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)), F.lit(0))
    return F.flatten(F.transform(parts, lambda part, k: F.slice(before(part, totals[k]), F.lit(1), F.size(part))))


def _split(rows: DataFrame, text: str, pattern: str, may_hold: Column) -> DataFrame:
    """Add the pattern's matches in the text and what stands between them.

    Each step is a column of its own, so that Spark works it out once.
    """
    values = F.when(may_hold, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return rows.withColumn("_values", values).withColumn("_gaps", F.when(F.size("_values") > 0, F.split(text, pattern, -1)))


def _around(k: Column) -> tuple[Column, Column]:
    """What stands shortly before and right after match ``k``."""
    return F.right(F.col("_gaps")[k], F.lit(20)), F.left(F.col("_gaps")[k + 1], F.lit(1))


def _matches(rows: DataFrame, text: str, name: str, pattern: str, may_hold: Column) -> DataFrame:
    """Add ``name``: an array of (start, end, value, before, after) of the pattern's matches."""
    rows = _split(rows, text, pattern, may_hold)
    lengths = F.transform("_values", lambda value, k: F.length(value) + F.length(F.col("_gaps")[k]))
    rows = rows.withColumn("_sums", F.when(F.size("_values") > 0, _running_sums(lengths)))

    def span(value: Column, k: Column) -> Column:
        start, (before, after) = F.col("_sums")[k] + F.length(F.col("_gaps")[k]), _around(k)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), before.alias("before"), after.alias("after"))

    found = F.when(F.size("_values") > 0, F.transform("_values", span)).otherwise(F.array().cast(_SPANS))
    return rows.withColumn(name, found).drop("_values", "_gaps", "_sums")


_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _replace(rows: DataFrame, text: str, pattern: str, may_hold: Column, chosen, replacement) -> DataFrame:
    """Replace each match in the text column that ``chosen`` accepts."""
    rows = _split(rows, text, pattern, may_hold)

    def piece(value: Column, k: Column) -> Column:
        return F.concat(F.col("_gaps")[k], F.when(chosen(value, *_around(k)), replacement(value)).otherwise(value))

    joined = F.concat(F.array_join(F.transform("_values", piece), ""), F.element_at("_gaps", -1))
    return rows.withColumn(text, F.when(F.size("_values") > 0, joined).otherwise(F.col(text))).drop("_values", "_gaps")


def _replace_by_rules(rows: DataFrame, text: str, replacement) -> DataFrame:
    """Replace all that the strict rules find in the text column, kind after kind."""
    def one(rows: DataFrame, kind: str) -> DataFrame:
        return _replace(rows, text, _PATTERNS[kind], _may_hold(F.col(text), kind), lambda value, *_: _valid(kind, value), lambda value: replacement(kind, value))

    return reduce(one, KINDS, rows)


def _likely_kind(value: Column) -> Column:
    address, letters, digits = value.rlike(r"@|[\[(]at[\])]"), value.rlike("[A-Za-z]"), F.length(_digits(value))
    return F.when(address, "email").when(letters, "secret").when(digits >= 14, "card").when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "ip").otherwise("phone")


def _form(value: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the trees see.  Counts end at 20, so that long codes have few different forms."""
    digits, size = F.length(_digits(value)), F.length(value)
    return {
        "digits": F.least(digits, F.lit(20)), "others": F.least(size - digits, F.lit(20)), "at": value.rlike(r"@|[\[(]at[\])]").cast("int"), "plus": F.startswith(value, F.lit("+")).cast("int"),
        "dots": size - F.length(F.replace(value, F.lit("."))), "blanks": size - F.length(F.replace(value, F.lit(" "))),
        "brackets": size - F.length(F.replace(value, F.lit("("))), "last": F.least(F.length(F.regexp_extract(value, "[0-9]*$", 0)), F.lit(20)),
        "joined": (before.rlike(r"[\p{L}\p{N}_=\"]$") | after.rlike(r"^[\p{L}\p{N}_=\"]")).cast("int"), "hinted": before.rlike(_HINTS).cast("int"),
        "runs": F.least(F.size(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))), F.lit(6)), "checked": _checked(value).cast("int"), "named": before.rlike(_SECRET_WORD).cast("int"),
        "marked": value.rlike(_MARKED_KEY).cast("int"),
    }


def _grow(forms: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int):
    """A regression tree as nested (feature, limit, low, high), for the log loss's slopes and curvatures."""
    def gain(part: np.ndarray) -> float:
        return slope[part].sum() ** 2 / (bend[part].sum() + 1)

    best = (1e-6, None, None)
    if depth:
        for feature in range(forms.shape[1]):
            for limit in np.unique(forms[:, feature])[:-1]:
                low = forms[:, feature] <= limit
                best = max(best, (gain(low) + gain(~low) - gain(low | ~low), feature, float(limit)), key=lambda x: x[0])
    _, feature, limit = best
    if feature is None:
        return float(RATE * slope.sum() / (bend.sum() + 1))
    low = forms[:, feature] <= limit
    return feature, limit, *(_grow(forms[part], slope[part], bend[part], depth - 1) for part in (low, ~low))


def _follow(tree, forms: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(forms), tree)
    feature, limit, low, high = tree
    return np.where(forms[:, feature] <= limit, _follow(low, forms), _follow(high, forms))


class ProposalJudge:
    """Boosted trees, and the score from which a proposal is accepted.

    They are fitted on counts of distinct forms, and applied as a column expression.
    """

    def __init__(self):
        self.trees, self.threshold = [], float("inf")

    def fit(self, forms: np.ndarray, label: np.ndarray, weight: np.ndarray) -> None:
        score = np.zeros(len(forms))
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            self.trees.append(_grow(forms, weight * (label - chance), weight * chance * (1 - chance), DEPTH))
            score += _follow(self.trees[-1], forms)

    def calibrate(self, forms: np.ndarray, label: np.ndarray, weight: np.ndarray) -> None:
        """Accept as much of what is likely as keeps PRECISION of it right."""
        score = np.round(sum(_follow(tree, forms) for tree in self.trees), 6)
        for limit in np.unique(score[score > 0]):
            accepted = score >= limit
            if (label * weight)[accepted].sum() >= PRECISION * weight[accepted].sum():
                self.threshold = float(limit) - 1e-4
                return

    def accepts(self, value: Column, before: Column, after: Column) -> Column:
        if not np.isfinite(self.threshold):
            return F.lit(False)

        def walk(tree, form: Column) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            feature, limit, low, high = tree
            return F.when(form[feature] <= limit, walk(low, form)).otherwise(walk(high, form))

        # As the variable of a lambda, the form is worked out once for all trees.
        forms = F.array(F.array(*_form(value, before, after).values()))
        return F.exists(forms, lambda form: reduce(lambda a, b: a + b, (walk(tree, form) for tree in self.trees)) >= self.threshold)


def fit_judge(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ProposalJudge:
    """Learn from about ``sample_texts`` texts that hold numbers or addresses; half of these set the threshold.

    Without examples for and against nothing can be learnt, and nothing is accepted.
    """
    # A plain explode would make Spark filter texts by the whole expression first, and work it out again.
    holding = documents.select("text").where(F.col("text").rlike(r"@|[0-9][^\p{L}]{5,}[0-9]"))
    share = min(1.0, sample_texts / max(holding.count(), 1))
    sample = holding.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).withColumn("apart", F.pmod(F.crc32("text"), F.lit(2)))
    found = _matches(sample, "text", "proposals", _PROPOSAL, F.lit(True)).select("apart", F.explode_outer("proposals").alias("p")).where("p is not null").select("apart", "p.*")
    confirmed = reduce(lambda a, b: a | b, (_confirms(kind, F.col("value")) for kind in KINDS))
    against = F.when(~_evident(F.col("value"), F.col("before")), F.array(_example(F.col("value"), F.col("before"), 0)))
    examples = found.select("apart", "after", F.explode_outer(F.when(confirmed, _rewritten(F.col("value"), F.col("before"))).otherwise(against)).alias("e"))
    examples = examples.union(sample.select("apart", F.lit(" ").alias("after"), F.explode_outer(_made_keys(F.col("text"))).alias("e"))).where("e is not null").select("apart", "after", "e.*")
    form = _form(F.col("value"), F.col("before"), F.col("after"))
    rows = examples.select("apart", "label", *(c.cast("double").alias(name) for name, c in form.items()))
    forms = rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("weight")).orderBy(*rows.columns).collect()
    judge = ProposalJudge()
    apart, label, weight = (np.array([row[c] for row in forms], float) for c in ("apart", "label", "weight"))
    forms = np.array([[row[name] for name in form] for row in forms], float).reshape(-1, len(form))
    learnt, tried = apart == 0, apart == 1
    if len(np.unique(label[learnt])) == 2 and tried.any():
        judge.fit(forms[learnt], label[learnt], weight[learnt])
        judge.calibrate(forms[tried], label[tried], weight[tried])
    return judge


def _settled(rows: DataFrame, names: list[str]) -> DataFrame:
    """The rows as they are; Spark won't work the named columns out again in order to filter by them early."""
    others = [c for c in rows.columns if c not in names]
    return rows.select(*others, F.explode_outer(F.array(F.struct(*names))).alias("_settled")).select(*others, *(F.col("_settled")[c].alias(c) for c in names))


def find_personal_data(documents: DataFrame, judge: ProposalJudge, carry: list[str]) -> DataFrame:
    """The ``carry`` columns with the spans of each kind and those ``judged``, all on whole texts.

    Positions are code points, the end exclusive.  A null text has no spans.
    """
    rows = documents.select(*carry, F.coalesce("text", F.lit("")).alias("_text"))
    for kind in KINDS:
        rows = _matches(rows, "_text", kind, _PATTERNS[kind], _may_hold(F.col("_text"), kind))
        rows = rows.withColumn(kind, _confirmed(kind))
    rows = _replace_by_rules(rows, "_text", lambda kind, value: F.repeat(F.lit(_FILLER), F.length(value)))
    rows = _matches(rows, "_text", "judged", _PROPOSAL, F.col("_text").rlike(_MAY_PROPOSE))
    judged = F.filter("judged", lambda span: ~F.contains(span["value"], F.lit(_FILLER)) & judge.accepts(span["value"], span["before"], span["after"]))
    return _settled(rows.withColumn("judged", judged).drop("_text"), [*KINDS, "judged"])


def redact(documents: DataFrame, judge: ProposalJudge | None = None) -> DataFrame:
    """Documents with personal data replaced by its kind in brackets; all else stays as it is."""
    judge = judge or fit_judge(documents)
    rows = _replace_by_rules(documents.select(F.struct(*documents.columns).alias("_row"), F.col("text").alias("_text")), "_text", lambda kind, value: F.lit(f"[{kind.upper()}]"))
    rows = _settled(_replace(rows, "_text", _PROPOSAL, F.col("_text").rlike(_MAY_PROPOSE), judge.accepts, lambda value: F.lit("[PRIVATE]")), ["_text"])
    return rows.select(*(F.col("_text").alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many pieces of personal data of each kind it holds, and where."""
    documents = read_table(spark, folder, "documents")
    found = find_personal_data(documents, fit_judge(documents), ["doc_id"])

    def named(kind: str, order: int) -> Column:
        return F.transform(kind, lambda span: F.struct(
            span["start"].alias("start"), F.lit(order).alias("order"),
            (_likely_kind(span["value"]) if kind == "judged" else F.lit(kind)).alias("kind"), span["end"].alias("end")))

    def listed(kinds: tuple[str, ...]) -> Column:
        spans = F.concat(*(named(kind, order) for order, kind in enumerate(kinds)))
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(KINDS), 256).alias("base_sha256"), listed((*KINDS, "judged")).alias("spans"))
