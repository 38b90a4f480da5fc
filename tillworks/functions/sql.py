"""DuckDB SQL equivalents of this package's column expressions, used by the jobs' reference queries."""

_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def normalize_name(text: str) -> str:
    """Trim and uppercase a name. The sharp s is expanded first because DuckDB's case mapping is one-to-one."""
    return f"upper(replace({trim_whitespace(text)}, 'ß', 'ss'))"


def rounded_quotient(dividend: str, divisor: str, places: int = 2) -> str:
    """Divide and round half away from zero. Uses integers because DuckDB divides decimals as floating point."""
    numerator = f"(({dividend}) * 10000)::HUGEINT"
    denominator = f"nullif((({divisor}) * 10000)::HUGEINT, 0)"
    units = f"sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) * {10**places} + abs({denominator})) // (2 * abs({denominator})))"
    return f"(({units})::DECIMAL(30,0) * {10**-places})"


def spend_segment(spend: str) -> str:
    return (
        f"CASE WHEN {spend} > 5000 THEN 'VIP' WHEN {spend} > 2000 THEN 'Premium' "
        f"WHEN {spend} > 500 THEN 'Regular' ELSE 'New' END"
    )
