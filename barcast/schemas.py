"""Column names and schemas for the tables that the library reads and writes."""

TICKER_KEY = ("ticker",)
BAR_KEY = ("ticker", "trade_date")
RANGE_KEY = ("ticker", "start_date", "end_date")

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume", "dividends", "stock_splits")
INDICATORS = (
    "returns",
    "ma5",
    "ma20",
    "ma50",
    "rsi",
    "macd",
    "signal_line",
    "bb_middle",
    "bb_upper",
    "bb_lower",
    "volume_ma5",
    "volume_ma20",
    "volatility",
)

# Model input features. Saved scalers and PCA components store their values in this order.
FEATURES = (*PRICE_COLUMNS, "volume", *INDICATORS)

# Model families, in tie-break order: when errors are equal, the earlier model ranks first.
MODELS = (
    "boosted_depthwise",
    "boosted_leafwise",
    "knn",
    "random_forest",
    "svr",
    "ridge",
)

BAR_VALUE_FIELDS = (
    "open_price double, high_price double, low_price double, close_price double, "
    "volume bigint, dividends double, stock_splits double"
)

TREES_TYPE = "array<array<struct<axis: int, threshold: double, le_node: int, gt_node: int, leaf: double>>>"
SCALER_TYPE = "struct<means: array<double>, scales: array<double>>"
PCA_TYPE = "struct<components: array<array<double>>, explained: array<double>>"
MODEL_TYPES = {
    "boosted_depthwise": f"struct<intercept: double, trees: {TREES_TYPE}>",
    "boosted_leafwise": f"struct<intercept: double, trees: {TREES_TYPE}>",
    "knn": "struct<points: array<array<double>>, targets: array<double>>",
    "random_forest": f"struct<trees: {TREES_TYPE}>",
    "svr": "struct<intercept: double, gamma: double, points: array<array<double>>, weights: array<double>>",
    "ridge": "struct<intercept: double, weights: array<double>>",
}

# Fitted tree models are serialized to `packed` and leave `trees` null, as a struct per node takes megabytes per row.
TREE_MODELS = ("boosted_depthwise", "boosted_leafwise", "random_forest")
FITTED_MODEL_FIELDS = ", ".join(
    f"{model} {MODEL_TYPES[model].replace(TREES_TYPE, f'{TREES_TYPE}, packed: binary')}"
    for model in MODELS
)

DAILY_BARS_SCHEMA = f"seq bigint, ticker string, trade_date date, {BAR_VALUE_FIELDS}, fetched_at timestamp_ntz"
DEDUPLICATED_BARS_SCHEMA = f"{DAILY_BARS_SCHEMA}, copies bigint"
BAR_FILES_SCHEMA = (
    "file_id bigint, file_name string, landed_at timestamp_ntz, csv_text string"
)
TICKER_UNIVERSE_SCHEMA = "ticker string, company_name string"
FORECAST_REQUESTS_SCHEMA = "request_id bigint, ticker string, start_date string, end_date string, received_at timestamp_ntz"
TRAINING_REQUESTS_SCHEMA = "run_id bigint, ticker string, start_date date, end_date date, requested_at timestamp_ntz"
BUNDLE_FIELDS = (
    "bundle_id bigint, ticker string, saved_at timestamp_ntz, train_start date, train_end date, "
    f"scaler {SCALER_TYPE}, pca {PCA_TYPE}"
)
SAVED_BUNDLES_SCHEMA = ", ".join(
    [BUNDLE_FIELDS, *(f"{model} {MODEL_TYPES[model]}" for model in MODELS)]
)


def double_fields(*names: str) -> str:
    """Return a DDL fragment that declares each named column as a double."""
    return ", ".join(f"{name} double" for name in names)


FEATURE_ROWS_SCHEMA = (
    f"ticker string, trade_date date, {double_fields(*FEATURES, 'target')}"
)
