"""Find personal data: emails, IP addresses, payment cards and phone numbers.

Strict rules find what surely is personal data. Wider patterns bring up more candidates,
on which labelers vote: the strict rule, a gazetteer, the words nearby and the form.
Nobody marks the truth, so expectation-maximisation estimates how reliable each labeler is
from how they agree over the whole corpus, and how likely each candidate is. From these
chances a final classifier learns what such spans look like, also where labelers are silent.

Only Spark functions are used. Voting and training see counts of votes and features, which
are few however large the corpus is.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
#: Candidates of each kind. The first alternative finds exactly what the strict rule
#: looks at. Repetitions give nothing back, so long texts take time in proportion.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        r"|\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++(?![._%+-]*@))"
    ),
    "ip": (
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
        r"|(?<![0-9A-Za-z:.])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{1,4}+){7}+(?![0-9A-Za-z:.])"
    ),
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]"
        r"|(?<![0-9(.+-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"
    ),
}
#: Endings of email domains, and first digits of card issuers.
DOMAINS = "com|org|net|edu|gov|info|biz|io|eu|at|be|br|ca|ch|cn|cz|de|dk|es|fi|fr|gr|hu|ie|in|it|jp|mx|nl|no|pl|pt|ru|se|tr|uk|us"
GAZETTEER = {
    "email": rf"(?i)\.(?:{DOMAINS})$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.|:",
    "card": r"^(?:3[0-9]|4|5[1-5]|2[2-7]|6[0245])",
    "phone": r"^\+[1-9]|^\(?[2-9]",
}
#: Words before a span that speak for its kind, and marks that speak for code, versions and keys.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|login|from|adresse)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|telefono)\b",
}
OTHERWISE = r"(?i)(?:\b(?:version|isbn|serial|order|token|key|build)\b[^\w]*|[=\"'#$/_\w])$"
#: A common way to write each kind.
FORMS = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9.-]{4,255}$",
    "ip": r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$|:",
    "card": r"^[0-9]{13,19}$|^[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}$",
    "phone": r"^(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?(?:[\x20.-]?[0-9]{2,4}){2,4}$",
}
NEARBY = 24
BLOCK = 256
MARK = "￿"
ROUNDS = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though ``body`` uses it often."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def starts(lengths: Column) -> Column:
    """Where each of many consecutive pieces starts. Sums are kept per block of pieces, so
    that texts with very many stay quick."""

    def of_blocks(sums: Column) -> Column:
        first = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("before"))
        return F.aggregate(
            sums, first, lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.concat(a["before"], F.array(a["sum"])).alias("before"))
        )["before"]

    def block(i: Column) -> Column:
        return F.floor(i / BLOCK).cast("int")

    def of_pieces(given: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), block(F.size(given) - 1)), lambda b: total(F.slice(given, b * BLOCK + 1, F.lit(BLOCK))))
        return let(
            of_blocks(sums),
            lambda before: F.transform(given, lambda _, i: before[block(i)] + total(F.slice(given, block(i) * BLOCK + 1, i % BLOCK))),
        )

    return let(lengths, of_pieces)


def candidates(text: Column, kind: str) -> Column:
    """What ``PATTERNS`` finds of one kind: ``start`` and ``end`` in characters, the
    ``found`` text, and what stands ``before`` and ``after`` it."""
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(" ")), PATTERNS[kind], f"{MARK}$0{MARK}")

    def spans(parts: Column) -> Column:
        def span(at: Column, i: Column) -> Column:
            return F.struct(
                at[i].alias("start"),
                at[i + 1].alias("end"),
                parts[i].alias("found"),
                F.right(parts[i - 1], F.lit(NEARBY)).alias("before"),
                F.left(parts[i + 1], F.lit(1)).alias("after"),
            )

        # Every other part is a match.
        places = F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2))
        return F.when(F.size(parts) > 1, let(starts(F.transform(parts, lambda p: F.char_length(p).cast("long"))), lambda at: F.transform(places, lambda i: span(at, i))))

    return let(F.split(marked, MARK, -1), spans)


def strict(found: Column, kind: str) -> Column:
    """Whether a candidate is personal data by the strict rule for its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "email":
        return F.contains(found, F.lit("@"))
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$") & ~F.contains(found, F.lit(":"))
    if kind == "card":
        return F.call_function("luhn_check", digits)
    return F.startswith(found, F.lit("+")) & F.length(digits).between(9, 15)


def judged(spans: Column, kind: str) -> Column:
    """Candidates with the votes of all labelers, one letter each (y, n or ? for no
    opinion), and the features that the final classifier looks at."""

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, "y").when(no, "n").otherwise("?")

    def judge(s: Column) -> Column:
        found, before, sure = s["found"], s["before"], strict(s["found"], kind)
        listed, formed, cued = found.rlike(GAZETTEER[kind]), found.rlike(FORMS[kind]), before.rlike(CUES[kind])
        votes = F.concat(vote(sure, ~sure), vote(listed, ~listed), vote(cued, before.rlike(OTHERWISE)), vote(formed, ~formed))

        def shape(text: Column) -> Column:
            return F.when(text == "", "edge").when(text.rlike(r"\s"), "space").when(text.rlike(r"\w"), "word").otherwise("mark")

        features = {
            "size": F.floor(F.log2(F.char_length(found))).cast("string"),
            "digits": F.floor(F.length(F.regexp_replace(found, "[^0-9]", "")) / 3).cast("string"),
            "marks": F.length(F.regexp_replace(found, "[0-9A-Za-z]", "")).cast("string"),
            "before": shape(F.right(before, F.lit(1))),
            "after": shape(s["after"]),
            "cued": cued.cast("string"),
        }
        return F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), found.alias("found"), sure.alias("sure"), votes.alias("votes"),
            F.array(*[F.concat(F.lit(f"{kind} {name} "), value) for name, value in features.items()]).alias("features"),
        )

    return F.transform(spans, judge)


def weigh_votes(counts: Iterable[tuple[str, float]]) -> dict[str, float]:
    """The chance that a candidate with these votes is personal data, for each of the given
    (votes, number of candidates), by expectation-maximisation.

    Labelers are taken to err independently. At first each vote counts the same; then how
    often a labeler says what of either kind of candidate, and how likely each candidate
    is, are estimated in turn from each other.
    """
    counts = sorted(counts)
    chance = {votes: (1 + votes.count("y")) / (2 + votes.count("y") + votes.count("n")) for votes, _ in counts}
    for _ in range(ROUNDS):
        seen, size = defaultdict(lambda: 1.0), [1.0, 1.0]
        for votes, n in counts:
            for true, share in enumerate((1 - chance[votes], chance[votes])):
                size[true] += n * share
                for labeler, vote in enumerate(votes):
                    seen[labeler, vote, true] += n * share
        for votes, _ in counts:
            odds = math.log(size[1] / size[0])
            for labeler, vote in enumerate(votes):
                said = [seen[labeler, vote, true] / sum(seen[labeler, v, true] for v in "yn?") for true in (0, 1)]
                odds += math.log(said[1] / said[0])
            chance[votes] = 1 / (1 + math.exp(min(700.0, max(-700.0, -odds))))
    return chance


def lookup(table: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for x in (item for pair in sorted(table.items()) for item in pair)])


def train_classifier(spans: DataFrame) -> dict[str, float]:
    """Weights of features, and of each kind by its name, in log-odds, learned by naive
    Bayes from the chances that the votes give to all candidates (one a row)."""
    counts = defaultdict(list)
    for row in spans.groupBy("kind", "votes").count().collect():
        counts[row["kind"]].append((row["votes"], row["count"]))
    if not counts:
        return {}
    chances = {f"{kind} {votes}": p for kind, given in counts.items() for votes, p in weigh_votes(given).items()}
    sizes = {kind: [1 + sum(n * abs(true - 1 + chances[f"{kind} {v}"]) for v, n in given) for true in (0, 1)] for kind, given in counts.items()}
    weighed = spans.select("kind", F.explode("features").alias("feature"), lookup(chances)[F.concat_ws(" ", "kind", "votes")].alias("chance"))
    weights = {kind: math.log(yes / no) for kind, (no, yes) in sizes.items()}
    for row in weighed.groupBy("kind", "feature").agg(F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no")).collect():
        no, yes = sizes[row["kind"]]
        weights[row["feature"]] = math.log((row["yes"] + 1) / (yes + 1)) - math.log((max(row["no"], 0.0) + 1) / (no + 1))
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data for every row of ``docs`` (``doc_id``, ``text``).

    A span has a ``kind`` of ``KINDS``, ``start`` and ``end`` (in characters, end exclusive),
    the text ``found`` and ``sure``, whether it follows the strict rule. Sure spans always
    stay; others do if the classifier finds them likelier than not. Spans come by kind in
    the order of ``KINDS``, then by start; spans of different kinds may overlap.

    Null and empty texts have no spans, repeated rows stay repeated and other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    every = F.flatten(F.array(*[F.coalesce(judged(candidates(text, kind), kind), F.array()) for kind in KINDS]))
    read = stored(docs.select("doc_id", every.alias("spans")))
    weights = train_classifier(read.select(F.explode("spans").alias("s")).select("s.*"))

    def odds(s: Column) -> Column:
        table = lookup(weights)
        return F.aggregate(s["features"], F.coalesce(table[s["kind"]], F.lit(0.0)), lambda a, f: a + F.coalesce(table[f], F.lit(0.0)))

    likely = F.filter("spans", lambda s: s["sure"] | (odds(s) > 0)) if weights else F.col("spans")
    return read.select(
        "doc_id", F.transform(likely, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "found", "sure")])).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
