"""Credentials left in texts: found through a trigram index, checked by regular expression.

Each block of texts is indexed by the trigrams that the rules require. A
rule's trigram query picks the texts worth searching; rules without mandatory
trigrams, such as long hexadecimal runs, search every text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame

from kestrel.llm.columns import with_python_columns
from kestrel.llm.trigrams import TrigramIndex, candidates, compiled, trigram_query

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    The secret itself is the match's group ``span``, by default all of it.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False
    span: int = 0


#: A private key from its BEGIN line to its END line, however its lines are quoted or joined. If END is missing, the key
#: ends with its base64: pieces of 16 characters or more, and shorter ones that fill a line.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*(?:Proc-Type|DEK-Info):[^\r\n\\]*)*"
    r"(?:(?:[\s\"'>#*|,;+]|\\[nr])*+[A-Za-z0-9+/=]{16,}+"
    r"|(?:[\x20\t\"'>#*|,;+]|\\r)*+(?:\n|\\n)(?:[\x20\t\"'>#*|]|\\r)*+[A-Za-z0-9+/=]++(?=[\x20\t\"',;]*(?:[\r\n\\]|\Z)))*)")

#: Three runs of characters joined by dots, the first two with the usual start. The first may stand behind other characters;
#: its start is looked for once in each run, so that time is in proportion to the text.
WEB_TOKEN = (r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?=eyJ))"
             r"(eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)")

#: Kinds of secrets in their reporting order: assignments, cloud access keys and hexadecimal keys first.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
    Rule("private_key", PRIVATE_KEY),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("web_token", WEB_TOKEN, span=1),
)


@dataclass
class Scanner:
    """Applies rules to blocks of texts."""

    rules: tuple[Rule, ...]
    patterns: list = field(init=False)

    def __post_init__(self):
        self.patterns = [compiled(rule.pattern, rule.any_case) for rule in self.rules]
        self.queries = [trigram_query(rule.pattern) for rule in self.rules]
        self.index = TrigramIndex(self.queries)

    def scan(self, texts: list[str | None]) -> list[list[dict]]:
        """Spans of each text, by start and then in the order of the rules."""
        whole = [text or "" for text in texts]
        postings = self.index.postings([text.encode() for text in whole])
        found: list[list[tuple[int, int, int]]] = [[] for _ in whole]
        for order, (rule, pattern, query) in enumerate(zip(self.rules, self.patterns, self.queries, strict=True)):
            for i in candidates(query, postings, len(whole)):
                for match in pattern.finditer(whole[i]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[i].append((match.start(rule.span), order, match.end(rule.span)))
        return [[{"kind": self.rules[order].kind, "start": start, "end": end} for start, order, end in sorted(spans)]
                for spans in found]

    def mask(self, texts: list[str | None], mark: str) -> list[str | None]:
        """The texts with ``mark`` in place of each span; overlapping spans become one mark."""
        masked = []
        for text, spans in zip(texts, self.scan(texts), strict=True):
            if spans:
                parts, end = [], 0
                for span in spans:
                    if span["start"] >= end:
                        parts += [text[end:span["start"]], mark]
                    end = max(end, span["end"])
                text = "".join([*parts, text[end:]])
            masked.append(text)
        return masked


@lru_cache(maxsize=2)
def worker_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(df: DataFrame, text: str = "text", output: str = "secrets",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with the secrets of each whole text as spans: kind, start and end in characters.

    A rule's matches are the leftmost ones that don't overlap each other; spans
    of different kinds may overlap. A null or empty text has none.
    """
    return with_python_columns(df, text, [(output, SPANS)],
                               lambda: lambda texts: [worker_scanner(rules).scan(texts)])


def mask_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with ``mark`` in place of each secret; texts without one stay as they are, null included."""
    return with_python_columns(df, text, [(text, "string")],
                               lambda: lambda texts: [worker_scanner(rules).mask(texts, mark)])
