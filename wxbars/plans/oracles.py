"""DuckDB statements of what the queries return, used to test the Spark plans.

Each `<name>.sql` file beside the code it checks is one SELECT over the raw
tables (registered as views under their own names).  A first comment line
`-- with: a, b` names shared common table expressions, each kept in its own
`<cte>.sql` file; they are prepended as a WITH clause in the listed order.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "sources", "plans", "models")

# Query name -> SQL file stem.
ORACLE_FILES = {
    "load_price_bars": "load_price_bars",
    "price_parse_rejects": "price_parse_rejects",
    "price_quote_versions": "price_quote_versions",
    "date_coverage": "date_coverage",
    "null_counts": "quote_null_counts",
    "preview_rows": "preview_rows",
    "price_indicators": "price_indicators",
    "moving_average": "moving_averages",
    "price_difference": "price_difference",
    "rsi": "price_rsi",
    "lag_features": "price_lags",
    "forward_fill": "volume_forward_fill",
    "forward_backward_fill": "bars_filled",
    "row_index": "bar_row_index",
    "scan_grid_files": "scan_grid_files",
    "select_variables": "select_variables",
    "file_dates": "file_dates",
    "field_means": "field_means",
    "weather_wide_table": "weather_wide_table",
    "reduce_weather_archive": "reduce_weather_archive",
    "weather_gaps": "weather_gaps",
    "grid_cell_stats": "grid_cell_stats",
    "dates_with_multiple_files": "dates_with_multiple_files",
    "late_arrivals": "late_arrivals",
    "lead_features": "weather_forecast_lead",
    "build_feature_table": "build_feature_table",
    "join_prices_weather": "join_prices_weather",
    "weather_price_coverage": "weather_price_coverage",
    "describe_numeric": "describe_numeric",
    "histogram": "histogram",
    "correlation_matrix": "correlation_matrix",
    "table_profile": "table_profile",
    "data_size": "data_size",
    "trend_series": "trend_series",
    "overlay_series": "overlay_series",
    "validate_shifts": "validate_shifts",
    "chronological_split": "chronological_split",
    "contiguous_folds": "contiguous_folds",
    "naive_forecast_metrics": "naive_forecast_metrics",
    "weather_price_correlation": "weather_price_correlation",
}


def _read(stem: str) -> str:
    root = resources.files("wxbars")
    for folder in _FOLDERS:
        f = root / folder / f"{stem}.sql"
        if f.is_file():
            return f.read_text()
    raise FileNotFoundError(stem)


def _split(text: str) -> tuple[list[str], str]:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- with:"):
        names = [n.strip() for n in lines[0][len("-- with:"):].split(",") if n.strip()]
        return names, "\n".join(lines[1:])
    return [], "\n".join(lines)


def statement(stem: str) -> str:
    """The complete SQL of one query file, its shared CTEs prepended."""
    names, body = _split(_read(stem))
    if not names:
        return body
    ctes = [f"{n} AS (\n{_split(_read(n))[1]}\n)" for n in names]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def all_oracles() -> dict[str, str]:
    return {name: statement(stem) for name, stem in ORACLE_FILES.items()}
