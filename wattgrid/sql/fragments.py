"""SQL fragments for the value and time rules, in the DuckDB dialect."""

from wattgrid.functions.values import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_SPACE = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
_NUMBER = r"'^[+-]?(([0-9]+[.]?[0-9]*)|([.][0-9]+))([eE][+-]?[0-9]+)?$'"
_INFINITY = r"'^(?i)[+-]?inf(inity)?$'"
_INSTANT = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$'"


def is_missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def is_number(x: str) -> str:
    t = f"trim({x}, {_SPACE})"
    return f"(regexp_matches({t}, {_NUMBER}) OR regexp_matches({t}, {_INFINITY}))"


def num(x: str) -> str:
    """Strict number parse: missing tokens null, numbers cast, other text raises."""
    return (f"(CASE WHEN {is_missing(x)} THEN NULL WHEN {is_number(x)} THEN CAST(trim({x}, {_SPACE}) AS DOUBLE) "
            f"ELSE error('malformed value ' || {x}) END)")


def num_lenient(x: str) -> str:
    return f"(CASE WHEN NOT {is_missing(x)} AND {is_number(x)} THEN CAST(trim({x}, {_SPACE}) AS DOUBLE) END)"


def status(x: str) -> str:
    return f"(CASE WHEN {is_missing(x)} THEN 'missing' WHEN {is_number(x)} THEN 'number' ELSE 'malformed' END)"


def inst(x: str) -> str:
    """Offset date-time text to its UTC wall time; invalid text gives null."""
    return (f"(CASE WHEN regexp_matches({x}, {_INSTANT}) "
            f"THEN timezone('UTC', TRY_CAST({x} AS TIMESTAMPTZ)) END)")


def pacific(x: str) -> str:
    return f"timezone('America/Los_Angeles', timezone('UTC', {x}))"
