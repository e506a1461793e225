"""Secret detection using regex patterns and a compression-based novelty score.

Three patterns match well-known formats. In addition, any long string after a sensitive keyword is
a candidate, but most of those are identifiers, paths and placeholders. To filter them out,
zstandard compresses the surrounding text with a dictionary of identifiers, once without the
candidate and once with it appended. The extra bytes per character are the candidate's novelty.
Identifiers consist of known substrings and compress well; generated keys barely compress at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.tasks import map_chunks, make_arrow_udf

# Known formats, as kind -> (regex, minimum secret length). The last group captures the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
NOVEL = "novel"
KINDS = (*SECRET_PATTERNS, NOVEL)

# Matches keywords that suggest a credential follows, or the username part of a URL.
_SENSITIVE_PATTERN = (
    r"(?i:auth|bearer|cookie|credential|key|pass|private|pwd|salt|secret|session|signature|token)"
    r"|://[^\s/:@]+:"
)
# Characters to search for a keyword before a candidate. A whitespace run, including any line
# breaks, counts as one character.
_LOOKBEHIND_CHARS = 48

# A candidate is a run of printable characters without quotes, brackets or separators.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_][A-Za-z0-9+/_.~!#$%^*-]{14,}[A-Za-z0-9+/_-]=*"

# Separator within a multiline value: a literal or escaped line break, quotes and line markers.
_LINE_BREAK = r"""[ \t"',+\\]*(?:\r?\n|(?:\\r)?\\n)"""
_NEXT_LINE = re.compile(rf"""{_LINE_BREAK}(?:[\s"',>#*-]|\+(?=[\s"'])|//\x20)*""")

# The last line of a multiline value may be too short to match the candidate pattern.
_LAST_LINE = re.compile(rf"""=?[A-Za-z0-9+/_-]{{1,15}}=*(?={_LINE_BREAK}|["']|\s*\Z)""")

# The BEGIN line of a PEM or ASCII-armoured key, plus any headers before the body, and its END line.
_PEM_HEADER = re.compile(
    r"-----BEGIN [A-Z0-9 ]*KEY(?: BLOCK)?-----(?:\s*[A-Za-z-]+: [^\n]*)*\s*"
)
_PEM_FOOTER = re.compile(rf"{_NEXT_LINE.pattern}(?:=\S{{4}}\s+)?-----END ")

# Words commonly found in source code identifiers, paths and placeholders.
COMMON_IDENTIFIERS = tuple("""
    access account admin api application argument authentication authorization base bearer bucket
    buffer builder cache callback certificate change client config configuration connection
    content context cookie create credentials current data database decode default description
    development directory dummy encode encryption endpoint environment error example expired factory
    field file format from generate get handler hash header here host identifier index insert
    instance internal key length load local login manager message method model name none number
    object options parameter password path placeholder private production profile project property
    provider public read refresh replace request required resource response result sample secret
    secure server service session settings signature storage store string system test this timeout
    token type update user username validate value variable version your
    """.split())

# Candidates are scored in chunks too short for entropy coding, so an unmatched byte costs one byte
# regardless of alphabet. Each chunk is padded with a tail because zstandard does not look for
# matches in the last bytes of a block, and stores a block raw unless compression shrinks it.
_CHUNK_BYTES = 48
_TAIL = b"\x01" + bytes(32)

_COMPRESSION_LEVEL = 9
_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, match_start: int, novelty: double>>"


class Finding(NamedTuple):
    """A secret's span in code points, end exclusive. ``novelty`` is set only for kind 'novel'.

    ``match_start`` is the start of the full match, which for an assignment includes the keyword.
    """

    kind: str
    start: int
    end: int
    match_start: int
    novelty: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Detects known secret formats and candidates that score at least ``min_novelty``.

    Novelty is compressed bytes per character, given ``identifiers`` and ``context_chars``
    characters of text on each side. A row's result is independent of other rows and columns.
    """

    identifiers: Sequence[str] = COMMON_IDENTIFIERS
    min_novelty: float = 0.75
    context_chars: int = 1024

    def primed_with(
        self, docs: DataFrame, max_words: int = 2000, min_doc_freq: int = 3
    ) -> SecretScanner:
        """Return a scanner whose dictionary also has the top ``max_words`` words of ``docs``.

        Words are ranked by document frequency over every ``text`` containing a sensitive keyword.
        They are runs of letters split at camelCase boundaries, so even a widely leaked key never
        enters the dictionary whole.
        """
        counts = map_chunks(
            docs.select("text"), _count_words, "word string, texts bigint"
        )
        top_words = (
            counts.groupBy("word")
            .agg(F.sum("texts").alias("texts"))
            .filter(F.col("texts") >= min_doc_freq)
            .orderBy(F.desc("texts"), "word")
            .take(max_words)
        )
        return replace(
            self, identifiers=(*(row.word for row in top_words), *self.identifiers)
        )

    def findings(self, text: Column | str) -> Column:
        """Return all secrets in ``text``, sorted by start and kind. Null or empty text has none.

        Each is a struct with the fields of ``Finding``. Kinds may overlap: an assignment that is
        also novel is a real key, while one that is not is likely a placeholder.
        """
        schema = f"findings {_FINDINGS_TYPE}"
        return make_arrow_udf(lambda texts: {"findings": self._scan(texts)}, schema)(
            text
        )["findings"]

    def redact(self, text: Column | str, replacement: str = "[SECRET]") -> Column:
        """Replace each secret with ``replacement``, merging overlaps. Nulls are preserved."""

        def redact_chunk(texts: pa.Array) -> dict:
            findings_by_row = self._scan(texts)
            redacted = [
                _redact(texts[i].as_py(), f, replacement)
                for i, f in enumerate(findings_by_row)
                if f
            ]
            has_findings = pa.array(map(bool, findings_by_row), pa.bool_())
            return {
                "text": pc.replace_with_mask(
                    texts, has_findings, pa.array(redacted, texts.type)
                )
            }

        return make_arrow_udf(redact_chunk, "text string")(text)["text"]

    def _scan(self, texts: pa.Array) -> list[list[Finding]]:
        prefilter = "|".join(
            [_SENSITIVE_PATTERN, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
        )
        compressor = self._compressor()
        findings_by_row = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[row].as_py()
            findings = [*_find_pattern_matches(text), *self._novel(text, compressor)]
            findings_by_row[row] = sorted(
                findings, key=lambda f: (f.start, KINDS.index(f.kind))
            )
        return findings_by_row

    def _compressor(self) -> zstandard.ZstdCompressor:
        content = _normalise_identifiers("".join(self.identifiers))
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            dictionary,
            write_content_size=False,
            write_dict_id=False,
        )

    def _novel(
        self, text: str, compressor: zstandard.ZstdCompressor
    ) -> Iterator[Finding]:
        candidates = list(_find_candidates(text))
        # Strip all candidates from the context, or a repeated key would compress against itself.
        stripped_text = _redact(text, candidates, "")
        removed_chars = 0
        for candidate in candidates:
            offset = candidate.start - removed_chars
            removed_chars += candidate.end - candidate.start
            context = stripped_text[
                max(0, offset - self.context_chars) : offset + self.context_chars
            ]
            value = text[candidate.start : candidate.end]
            novelty = _marginal_bytes(
                compressor,
                _normalise_identifiers(context),
                _normalise_identifiers(value),
            ) / len(value)
            if novelty >= self.min_novelty:
                yield candidate._replace(novelty=novelty)


def _marginal_bytes(
    compressor: zstandard.ZstdCompressor, context: bytes, value: bytes
) -> int:
    """Return the increase in compressed size from appending ``value`` to ``context``."""

    def compressed_block_size(chunk: bytes) -> int:
        stream = compressor.compressobj(len(context + chunk + _TAIL))
        stream.compress(context)
        stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        return len(stream.compress(chunk + _TAIL) + stream.flush())

    overhead = compressed_block_size(b"")
    starts = range(0, len(value), _CHUNK_BYTES)
    return sum(
        compressed_block_size(value[i : i + _CHUNK_BYTES]) - overhead for i in starts
    )


def _normalise_identifiers(text: str) -> bytes:
    """Normalise camelCase, snake_case, UPPER_CASE and kebab-case to the same bytes."""
    return text.encode().lower().translate(None, b"_-")


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                yield Finding(kind, start, end, match.start())


def _find_candidates(text: str) -> Iterator[Finding]:
    """Yield long strings that follow a sensitive keyword, and their continuation lines.

    Strings that look like a single word are skipped.
    """
    sensitive_re = re.compile(_SENSITIVE_PATTERN, re.ASCII)
    candidate_re = re.compile(_CANDIDATE_PATTERN)
    pem_body_starts = {header.end() for header in _PEM_HEADER.finditer(text)}
    next_line_start = -1
    for match in candidate_re.finditer(text):
        is_continuation = (
            match.start() <= next_line_start or match.start() in pem_body_starts
        )
        if not is_continuation and not sensitive_re.search(
            _preceding_context(text, match.start())
        ):
            continue
        if not _is_word(match[0]):
            yield Finding(NOVEL, *match.span(), match.start())
        if separator := _NEXT_LINE.match(text, match.end()):
            next_line_start = separator.end()
            # After an escaped line break, the candidate match starts at the "n" of "\n".
            next_is_candidate = candidate_re.match(
                text, next_line_start - 1
            ) or candidate_re.match(text, next_line_start)
            if not next_is_candidate and (
                last_line := _LAST_LINE.match(text, next_line_start)
            ):
                has_terminator = last_line[0].endswith("=") or _PEM_FOOTER.match(
                    text, last_line.end()
                )
                if has_terminator or is_continuation and not _is_word(last_line[0]):
                    yield Finding(NOVEL, *last_line.span(), last_line.start())


def _preceding_context(text: str, offset: int) -> str:
    """Return the text before ``offset`` to search for keywords, with whitespace collapsed."""
    context, width = "", 0
    while len(context) < _LOOKBEHIND_CHARS and width < offset:
        width = 2 * max(width, _LOOKBEHIND_CHARS)
        context = re.sub(
            r"\s\s+", " ", text[max(0, offset - width) : offset], flags=re.ASCII
        )
    return context[-_LOOKBEHIND_CHARS:]


def _is_word(value: str) -> bool:
    return value.isalpha() and (value[1:].islower() or value.isupper())


def _redact(text: str, findings: Sequence[Finding], replacement: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], replacement]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _count_words(batch: pa.RecordBatch) -> dict:
    texts = batch["text"].filter(
        pc.match_substring_regex(batch["text"], _SENSITIVE_PATTERN)
    )
    words = [
        word
        for text in texts.to_pylist()
        for word in {part.lower() for part in re.findall(r"[A-Za-z][a-z]{3,31}", text)}
    ]
    counts = pc.value_counts(pa.array(words, pa.string()))
    return {"word": counts.field("values"), "texts": counts.field("counts")}
