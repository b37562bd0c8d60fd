"""Count a text's subword tokens with a finite-state transducer.

A byte-pair vocabulary with scores merges the best-scored neighbours first.
Its result can be built from left to right: exactly one token can end at each
character so that it and the token before it would not have merged otherwise.
What comes next depends only on the last few characters and on the tokens that
end there, of which there are finitely many combinations.  They are the states
of a deterministic transducer, compiled as texts need them; each transition
carries the change in the number of tokens.

No token reaches over a word's start, so the transducer is back in its start
state there.  A chunk of text therefore acts on any state in the same way from
its first boundary on, and its effect is a small summary.  Summaries of
neighbouring chunks combine associatively, in any grouping.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import add_columns

SPACE = "▁"
#: Characters of a text summarized at a time.
CHUNK = 1 << 12
#: Words in each of two generations, and transitions and pairs of tokens, that
#: one worker remembers.
MAX_WORDS = 300_000
MAX_TRANSITIONS = 1_000_000
#: Small differences are kept in eight bits, raised by this.
ZERO = 128
#: Bits of a code point.
CODE_BITS = 21
#: The score of what is no piece.
NEVER = float("-inf")


class TokenCounter(dict):
    """Counts tokens of texts as a sentencepiece BPE model gives them.

    Maps a word to its number of tokens, so repeated words are looked up.
    """

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.scores):
            raise ValueError("a piece of this vocabulary reaches over a word boundary")
        self.pieces = [None, *self.scores]
        if max(map(len, self.scores), default=0) >= ZERO:
            raise ValueError("a piece of this vocabulary is too long")
        self.numbers = {piece: number for number, piece in enumerate(self.scores, 1)}
        #: What a piece can begin with and go on.
        self.open = {piece[:end] for piece in self.scores for end in range(len(piece))}
        self.older: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        """Begin with the start state alone.

        A state is what still matters of the text read so far: the longest end
        of the text with which some piece begins, and for each place in it where
        a piece may have begun, the number of the token ending there with the
        tokens up to there less those up to now.
        """
        start = ("", (ZERO,))
        self.states = [start]
        self.known = {start: 0}
        #: By state and character: the next state and the change in tokens.
        self.transitions: dict[int, int] = {}
        self.steps: dict[str, tuple[list[tuple[int, int]], list[int], str]] = {}
        self.agreed: dict[int, bool] = {}

    def _merged(self, text: str) -> list[str]:
        """The tokens of a short text by merging the best-scored neighbours first."""
        parts = list(text)
        get = self.scores.get
        scored = [get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while scored and (best := max(scored)) > NEVER:
            at = scored.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scored[at]
            if at:
                scored[at - 1] = get(parts[at - 1] + parts[at], NEVER)
            if at < len(scored):
                scored[at] = get(parts[at] + parts[at + 1], NEVER)
        return parts

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` stays a token of its own after ``before``."""
        one, other = self.pieces[before], self.pieces[token]
        agreed = one is None or self._merged(one + other) == [one, other]
        self.agreed[before << 32 | token] = agreed
        return agreed

    def _step(self, text: str) -> tuple[list[tuple[int, int]], list[int], str]:
        """What a state's text with one more character allows, whatever tokens end in it.

        The tokens that may end now, longest first, each with the position of
        the place where it begins; the positions of the places that still
        matter; and the text that still matters.
        """
        places = [at for at in range(len(text)) if text[at:-1] in self.open]
        tokens = [(n, self.numbers[text[at:]]) for n, at in enumerate(places) if text[at:] in self.numbers]
        kept = [n for n, at in enumerate(places) if text[at:] in self.open]
        step = self.steps[text] = (tokens, kept, text[places[kept[0]] :] if kept else "")
        return step

    def _compile(self, state: int, code: int) -> int:
        """Make the transition of ``state`` on a character."""
        character = chr(code)
        if character not in self.numbers:
            # Spelled as bytes, which merge with nothing.
            after, change = 0, len(character.encode("utf-8"))
        else:
            text, ends = self.states[state >> CODE_BITS]
            text += character
            tokens, kept, tail = self.steps.get(text) or self._step(text)
            for place, token in tokens:
                end = ends[place]
                follows = self.agreed.get(end >> 8 << 32 | token)
                if follows or (follows is None and self._follows(end >> 8, token)):
                    break
            change = (end & 255) - ZERO + 1
            key = (tail, (*[ends[place] - change for place in kept], token << 8 | ZERO))
            after = self.known.setdefault(key, len(self.states))
            if after == len(self.states):
                self.states.append(key)
        step = self.transitions[state | code] = after << CODE_BITS + 8 | change + ZERO
        return step

    def run(self, text: str) -> int:
        """Tokens of ``text``, in which white space is already marked."""
        state = total = 0
        get = self.transitions.get
        for code in map(ord, text):
            step = get(state | code) or self._compile(state, code)
            state = step >> 8
            total += step & 255
        return total - ZERO * len(text)

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            # Words in use come back from the older half; the rest go next time.
            self.older = dict(self)
            self.clear()
        if word in self.older:
            return self.setdefault(word, self.older[word])
        if max(len(self.transitions), len(self.agreed)) >= MAX_TRANSITIONS:
            self._forget()
        # A word that begins with a line break has no space before it.
        count = self.run(word if word[:1] == "\n" else SPACE + word)
        self[word] = count
        return count

    def count_words(self, text: str) -> int:
        """Tokens of a text that begins at a word's start, its space left out."""
        if "  " in text or " \n" in text or text[:1] == " ":
            return self.run(SPACE + text.replace(" ", SPACE))
        return sum(map(self.__getitem__, text.replace("\n", " \n").split(" ")))

    def summary(self, chunk: str) -> Summary:
        first = chunk.find(" ")
        while first > 0 and chunk[first - 1] == " ":
            first = chunk.find(" ", first + 1)
        last = chunk.rstrip(" ").rfind(" ")
        # A run of spaces belongs to the word after it.
        while last > 0 and chunk[last - 1] == " ":
            last -= 1
        if first <= 0 or last <= first:
            return Summary(chunk, None, "")
        return Summary(chunk[:first], self.count_words(chunk[first + 1 : last]), chunk[last:])

    def combine(self, one: Summary, other: Summary) -> Summary:
        """The summary of two neighbouring chunks."""
        if one.inner is None or other.inner is None:
            if one.inner is None and other.inner is None:
                return self.summary(one.head + other.head)
            if one.inner is None:
                return Summary(one.head + other.head, other.inner, other.tail)
            return Summary(one.head, one.inner, one.tail + other.head)
        return Summary(one.head, one.inner + self.count_words(one.tail[1:] + other.head) + other.inner, other.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """Tokens of a whole text; 0 for the empty one."""
        if not text:
            return 0
        # The model reads its own mark for a space as a space.
        text = text.replace(SPACE, " ")
        parts = [self.summary(text[at : at + chunk]) for at in range(0, len(text), chunk)]
        while len(parts) > 1:
            pairs = [self.combine(*parts[at : at + 2]) for at in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(parts) - len(parts) % 2 :]
        whole = parts[0]
        if whole.inner is None:
            return self.count_words(whole.head)
        return self.count_words(whole.head) + whole.inner + self.count_words(whole.tail[1:])


@dataclass(frozen=True)
class Summary:
    """A chunk's effect: tokens between its first and last word boundary, and what lies outside.

    ``inner`` is None for a chunk too short to hold two boundaries; ``head`` is
    then the chunk itself.
    """

    head: str
    inner: int | None
    tail: str


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, without begin or end marks.

    Null and empty texts have none.  An input column named ``count_col`` is
    replaced; other columns and repeated rows stay.
    """
    return add_columns(docs, {count_col: token_count_column(docs[text_col], model_path)})


@lru_cache(maxsize=1)
def _counter(model_path: str) -> TokenCounter:
    """One counter for all tasks of a worker process, so what it learns stays."""
    return TokenCounter(model_path)


def token_count_column(text: Column, model_path: str) -> Column:
    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_path)
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return count.asNondeterministic()(text)
