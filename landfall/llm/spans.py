"""SQL expression builders for the span arrays of a single text.

A span is a struct of zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive).
All arguments and return values are SQL strings.
"""

_BLOCK_SIZE = 256


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def running_sums(values: str) -> str:
    """Return the n + 1 prefix sums of n integers, starting with 0."""
    return _prefix_scan(values, "{} + {}")


def running_maxima(values: str) -> str:
    """Return the n + 1 prefix maxima of n integers, with 0 as the initial value and lower bound."""
    return _prefix_scan(values, "greatest({}, {})")


def _prefix_scan(values: str, op_template: str) -> str:
    """Build a blocked prefix scan, seeding each block with the aggregate of the preceding blocks.

    ``array_append`` copies the array, so scanning a long array in one pass would be quadratic.
    """

    def scan(items: str, initial: str) -> str:
        next_value = op_template.format("element_at(done, -1)", "item")
        return f"aggregate({items}, array({initial}), (done, item) -> array_append(done, {next_value}))"

    blocks = f"transform(sequence(0, int(size(items) / {_BLOCK_SIZE})), at -> slice(items, at * {_BLOCK_SIZE} + 1, {_BLOCK_SIZE}))"
    block_totals = f"transform(blocks, block -> aggregate(block, 0, (done, item) -> {op_template.format('done', 'item')}))"
    scanned = f"flatten(transform(blocks, (block, at) -> slice({scan('block', 'bases[at]')}, 1, {_BLOCK_SIZE})))"
    return let(
        "items",
        values,
        let("blocks", blocks, let("bases", scan(block_totals, "0"), scanned)),
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each of the sorted ``spans`` in ``text`` with ``replacement``, an expression over ``span``.

    Overlapping spans are merged and use the first span's replacement.
    """
    gap_text = "substring(given.text, reach[at] + 1, span.start - reach[at])"
    segments = f"transform(given.spans, (span, at) -> if(span.start < reach[at], '', concat({gap_text}, {replacement})))"
    joined = f"concat(array_join({segments}, ''), substring(given.text, element_at(reach, -1) + 1))"
    replaced = let("reach", running_maxima("given.spans.end"), joined)
    return let("given", f"struct({text} as text, {spans} as spans)", replaced)
