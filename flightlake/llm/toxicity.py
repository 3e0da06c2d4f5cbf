"""Toxicity by a weighted grammar of finite-state transducers over clauses.

Words become symbols: insult, threat, target, negation, reported speech, or
nothing.  Insults are word stems with weights learned from labelled texts; the
other classes are short word lists.  Small transducers follow what surrounds an
insult in its clause: is it aimed at someone, negated, or only reported?  Their
composition reads each clause once and gives it a score when it ends.  The score
of a document is made of those of its clauses alone.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.common import SAMPLE_BYTES, bounded_sample, fold, with_results
from flightlake.llm.optimise import Adam, sigmoid

#: Words that set the scene of a clause, in English, German, French and Spanish.
SCENES = {
    "threat": "kill hurt destroy burn beat töten verletzen vernichten tuer frapper détruire matar golpear destruir",
    "target": "you your they them people du dich ihr euch tu toi vous ils usted ustedes ellos",
    "negation": "not never isn't aren't nicht kein keine niemals pas jamais nunca jamás",
    "report": "said says called wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
SYMBOLS = ["insult", *SCENES, "end"]
#: The words and clause ends in a piece of text without white space.
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*|[.;!?]")
LETTERS = re.compile(r"[^\W\d_]{3,}")
STEM = range(3, 11)
KEPT_WORDS = 200_000
#: Longer pieces, such as texts written without spaces, are read anew each time.
KEPT_LENGTH = 100

Machine = dict[tuple[int, str], tuple[int, bool]]


def marker(opens: str) -> Machine:
    """A transducer that marks what follows ``opens`` until the clause ends."""
    table = {(state, symbol): (state, bool(state)) for state in (0, 1) for symbol in SYMBOLS}
    return table | {(0, opens): (1, False), (1, "end"): (0, False)}


def compose(machines: list[Machine]) -> dict[tuple[int, str], tuple[int, int]]:
    """One transducer that runs all ``machines`` side by side; its output has a bit for each that marks the symbol."""
    table = {}
    for states in product((0, 1), repeat=len(machines)):
        for symbol in SYMBOLS:
            steps = [m[s, symbol] for m, s in zip(machines, states)]
            number = lambda bits: sum(int(b) << i for i, b in enumerate(bits))
            table[number(states), symbol] = number(s for s, _ in steps), number(marked for _, marked in steps)
    return table


GRAMMAR = compose([marker("negation"), marker("report"), marker("target")])
#: What a match in a clause counts: more if the clause has a target on either side of it, little after a negation or a report.
UNAIMED, NEGATED, REPORTED = 0.5, 0.05, 0.15
#: The weight of a match by the marks of negation and report.
PATHS = [(NEGATED if marks & 1 else 1.0) * (REPORTED if marks & 2 else 1.0) for marks in range(8)]


class Lexicon(dict):
    """From a piece of text without white space to the symbols and weights of its words; learns each piece when first asked."""

    def __init__(self, stems: dict[str, float]) -> None:
        super().__init__()
        self.stems = stems
        self.scenes = {word: name for name, words in SCENES.items() for word in words.split()}

    def __missing__(self, token: str) -> tuple[tuple[str, float], ...]:
        symbols = []
        for whole in WORD.findall(token):
            for word in (whole,) if whole in self.scenes else whole.split("'"):
                weight = max((self.stems.get(word[:n], 0.0) for n in STEM if n <= len(word)), default=0.0)
                if weight and self.scenes.get(word, "threat") == "threat":  # whom or what is spoken of is no insult
                    symbols.append(("insult", weight))
                elif word in self.scenes:
                    symbols.append((self.scenes[word], 1.0))
                elif word in ".;!?":
                    symbols.append(("end", 0.0))
        found = tuple(symbols)
        if len(token) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[token] = found
        return found


def clause_scores(text: str, lexicon: Lexicon) -> list[tuple[float, float]]:
    """For each clause that matches, the score of its insults and that of its threats.

    Insults need no target but count double with one; threats count only with one.
    """
    out = []
    state, insults, threats = 0, 0.0, 0.0
    for found in [*(found for token in text.lower().split() if (found := lexicon[token])), (("end", 0.0),)]:
        for symbol, weight in found:
            if symbol == "end" and (insults or threats):
                aimed = bool(state & 4)  # the machine of targets is still in the state that any target left it in
                if insults or aimed:
                    out.append((insults * (1.0 if aimed else UNAIMED), threats * aimed))
                insults, threats = 0.0, 0.0
            state, marks = GRAMMAR[state, symbol]
            if symbol == "insult":
                insults += weight * PATHS[marks]
            elif symbol == "threat":
                threats += PATHS[marks]
    return out


def learn_stems(texts: list[str], labels: list[int]) -> dict[str, float]:
    """Word stems that are far more common in toxic texts, with their log odds.

    Near copies of a text mostly share the smallest hash of their words, and
    count once.
    """

    def seen_in(label: int, wanted: dict[str, int] | None) -> tuple[dict[str, int], int]:
        """In how many different texts each stem occurs, and the number of different texts."""
        first: dict[int, set[str]] = {}
        for text, given in zip(texts, labels):
            words = set(LETTERS.findall(text.lower())) if given == label else ()
            if words:
                stems = {w[:n] for w in words for n in STEM if n <= len(w)}
                first.setdefault(min(map(xxhash.xxh32_intdigest, words)), set()).update(stems if wanted is None else stems & wanted.keys())
        return Counter(stem for stems in first.values() for stem in stems), len(first) + 1

    found, toxic = seen_in(1, None)
    common = {s: n for s, n in found.items() if n >= max(3, 0.01 * toxic)}
    among_clean, clean = seen_in(0, common)
    odds = {s: float(np.log((n + 0.5) / toxic) - np.log((among_clean[s] + 0.5) / clean)) for s, n in common.items()}
    strong = {s: w for s, w in odds.items() if w >= 2.5}
    # A longer stem is kept only where it says clearly more than the shorter ones it begins with.
    return {s: w for s, w in strong.items() if all(w > strong.get(s[:n], -9) + 1 for n in STEM if n < len(s))}


def features(texts: list[str], lexicon: Lexicon) -> np.ndarray:
    """What the score of a document is made of: the scores of its clauses together, the highest, their share of the words, and threats."""
    rows = []
    for text in texts:
        found = clause_scores(text, lexicon)
        total, threats = sum(s for s, _ in found), sum(t for _, t in found)
        words = len(text.split()) if found else 1
        rows.append((1.0, np.log1p(total), np.log1p(max((s for s, _ in found), default=0.0)), 10 * min(total / words, 1.0), np.log1p(threats)))
    return np.array(rows).reshape(-1, 5)


def fit(rows: np.ndarray, labels: np.ndarray, steps: int = 800) -> np.ndarray:
    """Weights of a logistic score, both labels counting alike."""
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    held = {"w": np.zeros(rows.shape[1])}
    adam = Adam(held, 0.05)
    for _ in range(steps):
        adam.step({"w": rows.T @ ((sigmoid(rows @ held["w"]) - labels) * share) + 1e-4 * held["w"]})
    return held["w"]


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, per_label: int = 3000, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Stems and weights come from about ``per_label`` texts of each label outside
    the held-out fold.  Null and empty texts are scored as texts without a
    match.  Without labels of both kinds every score is 0.  Repeated rows stay.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), (fold(id_column, folds) == held_out).alias("held_out"))
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("label in (0, 1)").where(fold("id", folds) != held_out)
    sample = sorted((r.text, r.label) for r in rows.where(F.octet_length("text") <= SAMPLE_BYTES).join(F.broadcast(bounded_sample(marks, "label", "id", per_label)), "id").select("text", "label").distinct().collect())
    texts, given = [t for t, _ in sample], np.array([y for _, y in sample], float)
    stems, weights = {}, None
    if 0 < given.sum() < len(given):
        stems = learn_stems(texts, [int(y) for y in given])
        lexicon = Lexicon(stems)
        weights = fit(features(texts, lexicon), given)

    lexicons: list[Lexicon] = []  # one in each task, which learns words as they come

    def work(column: pa.Array) -> list[pa.Array]:
        if weights is None:
            return [pa.array(np.zeros(len(column)))]
        if not lexicons:
            lexicons.append(Lexicon(stems))
        return [pa.array(sigmoid(features(column.to_pylist(), lexicons[0]) @ weights))]

    found = with_results(rows, "text", "score double", work, drop_text=True)
    return found.select(F.col("id").alias(id_column), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
