"""Test data builders. All tickers, prices, files and models are synthetic, and many are intentionally invalid."""

import itertools
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from barcast.schemas import BAR_VALUE_COLUMNS, FEATURES, MODELS
from barcast.sources.tables import TABLE_SCHEMAS

NAN = float("nan")
FIRST_DAY = date(2023, 9, 1)
CSV_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
EDGE_CASE_TICKERS = ("007", "brk.b", "BRK.B", ' a,"b" ', "Ünï/=%", "")

_ids = itertools.count(2**62)

_NUMBER = pa.float64()
_MOMENT = pa.timestamp("us")
_VECTOR_TYPE = pa.list_(_NUMBER)
_NODE_TYPE = pa.struct(
    {
        "axis": "int32",
        "threshold": _NUMBER,
        "le_node": "int32",
        "gt_node": "int32",
        "leaf": _NUMBER,
    }
)
_TREES_TYPE = pa.list_(pa.list_(_NODE_TYPE))
TABLE_COLUMNS = {
    "daily_bars": {
        "seq": "int64",
        "ticker": "string",
        "trade_date": "date32",
        **{
            name: "int64" if name == "volume" else _NUMBER for name in BAR_VALUE_COLUMNS
        },
        "fetched_at": _MOMENT,
    },
    "bar_files": {
        "file_id": "int64",
        "file_name": "string",
        "landed_at": _MOMENT,
        "csv_text": "string",
    },
    "ticker_universe": {"ticker": "string", "company_name": "string"},
    "forecast_requests": {
        "request_id": "int64",
        **dict.fromkeys(("ticker", "start_date", "end_date"), "string"),
        "received_at": _MOMENT,
    },
    "training_requests": {
        "run_id": "int64",
        "ticker": "string",
        **dict.fromkeys(("start_date", "end_date"), "date32"),
        "requested_at": _MOMENT,
    },
    "saved_bundles": {
        "bundle_id": "int64",
        "ticker": "string",
        "saved_at": _MOMENT,
        **dict.fromkeys(("train_start", "train_end"), "date32"),
        "scaler": pa.struct({"means": _VECTOR_TYPE, "scales": _VECTOR_TYPE}),
        "pca": pa.struct(
            {"components": pa.list_(_VECTOR_TYPE), "explained": _VECTOR_TYPE}
        ),
        **dict.fromkeys(
            MODELS[:2], pa.struct({"intercept": _NUMBER, "trees": _TREES_TYPE})
        ),
        "knn": pa.struct({"points": pa.list_(_VECTOR_TYPE), "targets": _VECTOR_TYPE}),
        "random_forest": pa.struct({"trees": _TREES_TYPE}),
        "svr": pa.struct(
            {
                "intercept": _NUMBER,
                "gamma": _NUMBER,
                "points": pa.list_(_VECTOR_TYPE),
                "weights": _VECTOR_TYPE,
            }
        ),
        "ridge": pa.struct({"intercept": _NUMBER, "weights": _VECTOR_TYPE}),
    },
}
TABLE_COLUMNS["exchange_bars"] = TABLE_COLUMNS["daily_bars"]


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_COLUMNS[name]))


def make_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(table(name, rows), TABLE_SCHEMAS[name])


def read_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(name, rows), table_dir / f"{next(_ids)}.parquet")


def random_walk(length: int, seed: int) -> list[float]:
    return list(
        100 * np.exp(np.random.default_rng(seed).normal(0, 0.02, length).cumsum())
    )


def bars(ticker: str, closes, start_date: date = FIRST_DAY, **overrides) -> list[dict]:
    """Build one bar per close on consecutive weekdays, with valid defaults and a next-morning fetch time."""
    rows = []
    for i, close in enumerate(closes):
        trade_date = np.busday_offset(start_date, i, roll="forward").item()
        base_price = close if close is not None and close > 0 else 50.0
        row = {
            "seq": next(_ids),
            "ticker": ticker,
            "trade_date": trade_date,
            "open_price": base_price * (1 + i % 3 / 200),
            "high_price": base_price * 1.02,
            "low_price": base_price * 0.97,
            "close_price": close,
            "volume": 5_000_000_000 + i * 7919 % 1000,
            "dividends": 0.0,
            "stock_splits": 0.0,
            "fetched_at": datetime.combine(trade_date + timedelta(days=1), time(6)),
        }
        rows.append(row | overrides)
    return rows


def make_redelivered_bar(bar: dict, **changes) -> dict:
    """Copy a bar with a new sequence number and a later fetch time."""
    return (
        bar
        | {"seq": next(_ids), "fetched_at": bar["fetched_at"] + timedelta(days=400)}
        | changes
    )


def make_bundle(
    ticker: str, saved_at: datetime = datetime(2024, 12, 1), **changes
) -> dict:
    """Build a valid bundle whose only PCA component is the close, so its ridge model predicts the current close."""
    stump = [
        {"axis": 0, "threshold": 75.0, "le_node": 2, "gt_node": 1},
        {"leaf": 30.0},
        {"leaf": -5.0},
    ]
    return {
        "bundle_id": next(_ids),
        "ticker": ticker,
        "saved_at": saved_at,
        "train_start": date(2023, 1, 1),
        "train_end": date(2023, 12, 15),
        "scaler": {"means": [0.0] * len(FEATURES), "scales": [1.0] * len(FEATURES)},
        "pca": {
            "components": [[float(name == "close_price") for name in FEATURES]],
            "explained": [0.96],
        },
        "boosted_depthwise": {"intercept": 70.0, "trees": [stump, [{"leaf": 1.0}]]},
        "boosted_leafwise": {"intercept": 60.0, "trees": []},
        "knn": {
            "points": [[70.0]] * 6 + [[100.0]],
            "targets": [70.0, 71.0, 72.0, 73.0, 74.0, 999.0, 100.0],
        },
        "random_forest": {"trees": [stump, [{"leaf": 140.0}]]},
        "svr": {
            "intercept": 80.0,
            "gamma": 0.01,
            "points": [[75.0], [100.0]],
            "weights": [-4.0, 15.0],
        },
        "ridge": {"intercept": 0.0, "weights": [1.0]},
    } | changes


def make_request(
    ticker,
    start="2023-01-01",
    end="2024-12-31",
    received_at=datetime(2025, 3, 1, 23, 30),
) -> dict:
    return dict(
        zip(
            TABLE_COLUMNS["forecast_requests"],
            (next(_ids), ticker, start, end, received_at),
        )
    )


def make_training_request(
    ticker,
    start=date(2023, 1, 1),
    end=date(2025, 1, 1),
    requested_at=datetime(2025, 6, 1),
) -> dict:
    return dict(
        zip(
            TABLE_COLUMNS["training_requests"],
            (next(_ids), ticker, start, end, requested_at),
        )
    )


def make_download(
    file_name: str, csv_text: str | None, landed_at: datetime = datetime(2025, 6, 3)
) -> dict:
    return {
        "file_id": next(_ids),
        "file_name": file_name,
        "landed_at": landed_at,
        "csv_text": csv_text,
    }


def bars_to_download(
    rows: list[dict], landed_at: datetime = datetime(2025, 6, 3)
) -> dict:
    """Serialize one ticker's bars to a download in the provider's CSV format."""
    lines = (
        ",".join(str(row[name]) for name in ("trade_date", *BAR_VALUE_COLUMNS))
        for row in rows
    )
    return make_download(
        f"{rows[0]['ticker']}_raw_data.csv", "\n".join([CSV_HEADER, *lines]), landed_at
    )


def write_market(data_dir: Path, **tables: list[dict]) -> str:
    """Write tables to `data_dir` and return its path. `ticker_universe` defaults to the tickers in `daily_bars`."""
    default_universe = [
        {"ticker": ticker}
        for ticker in {row["ticker"] for row in tables.get("daily_bars", [])}
    ]
    for name, rows in ({"ticker_universe": default_universe} | tables).items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def _make_edge_case_bars() -> list[dict]:
    closes = random_walk(420, seed=1)
    closes[:3], closes[80:95], closes[200], closes[230], closes[-1] = (
        [None] * 3,
        [NAN] * 15,
        0.0,
        -4.0,
        None,
    )
    faulty_bars = bars("FAULTY", closes)
    faults = {
        150: {"volume": None},
        250: {"volume": 0, "open_price": 0.0, "high_price": 1.0},
        260: {"low_price": NAN},
    }
    for i, fault in (
        faults | {270: {"dividends": None}, 300: {"fetched_at": datetime(2025, 4, 1)}}
    ).items():
        faulty_bars[i] |= fault
    originals = bars("COPIED", random_walk(150, seed=2))
    duplicates = [make_redelivered_bar(bar) for bar in originals[:40]] + [
        make_redelivered_bar(originals[5], open_price=-1.0)
    ]
    duplicates.append(
        make_redelivered_bar(
            originals[140], seq=-7, close_price=originals[140]["close_price"] + 1
        )
    )
    return [
        *faulty_bars,
        *originals[:60],
        *originals[63:],
        *duplicates,
        *bars("RISING", np.arange(1.0, 81.0)),
        *bars("ALMOST", random_walk(79, seed=3)),
        *bars("BRIEF", random_walk(56, seed=4)),
        *bars("BARELY", random_walk(57, seed=5), volume=1000),
        *bars("FLAT", [0.1] * 70),
        *bars("SINGLE", [5.0]),
        *(
            bar
            for seed, ticker in enumerate(EDGE_CASE_TICKERS)
            for bar in bars(ticker, random_walk(100, 10 + seed))
        ),
    ]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build edge-case rows for every input table."""
    served_tickers = (
        "FAULTY",
        "COPIED",
        "RISING",
        "ALMOST",
        "FLAT",
        "NO_BARS",
        *EDGE_CASE_TICKERS,
    )
    universe_tickers = (*served_tickers, "BRIEF", "BARELY", "SINGLE", "RISING")
    duplicate_request = make_request("\u00a0RISING\t", "2023-1-5")
    line = "2025-06-02 00:00:00+09:00,1,2,0.5,1.5,10,0,0"
    return {
        "daily_bars": _make_edge_case_bars(),
        "exchange_bars": [
            *_make_edge_case_bars(),
            *bars(
                "PAYS",
                [None, 9.0, -1.0, NAN, 0.5, 8.0],
                dividends=1.0,
                stock_splits=0.5,
            ),
        ],
        "ticker_universe": [{"ticker": ticker} for ticker in universe_tickers],
        "saved_bundles": [
            *(
                make_bundle(ticker)
                for ticker in (*served_tickers, "SINGLE", "UNLISTED")
            ),
            make_bundle("COPIED", datetime(2025, 3, 1, 12), ridge=None, train_end=None),
            make_bundle(
                "COPIED",
                datetime(2025, 3, 1, 12),
                ridge=None,
                svr=None,
                train_start=None,
            ),
            make_bundle("007", datetime(2025, 2, 1), pca=None),
            make_bundle("BRIEF", **dict.fromkeys(MODELS)),
        ],
        "forecast_requests": [
            *(
                make_request(ticker)
                for ticker in (*universe_tickers, None, "rising", "\u200bRISING")
            ),
            *(
                make_request("COPIED", received_at=datetime(2025, month, 1, hour))
                for month in (1, 3, 5)
                for hour in (3, 12)
            ),
            *(
                make_request("RISING", end=end)
                for end in (
                    "2023-01-30",
                    "2023-01-31",
                    "2022-01-01",
                    "2024-02-30",
                    None,
                )
            ),
            *(
                make_request(
                    "FAULTY", end="2025-05-01", received_at=datetime(2025, month, 1)
                )
                for month in (4, 5)
            ),
            make_request("FAULTY", start="2023-12-28"),
            make_request(
                "RISING", start="0001-01-01", received_at=datetime(2024, 12, 31)
            ),
            make_request("RISING", end="2024-06-01", received_at=datetime(2024, 6, 1)),
            duplicate_request,
            duplicate_request,
        ],
        "training_requests": [
            *(
                make_training_request(ticker)
                for ticker in (
                    "FAULTY",
                    "COPIED",
                    "COPIED",
                    "BRIEF",
                    "BARELY",
                    "FLAT",
                    "NO_BARS",
                )
            ),
            make_training_request(
                "FAULTY", end=date(2024, 9, 1), requested_at=datetime(2025, 5, 1)
            ),
            make_training_request(
                "FAULTY", end=date(2022, 1, 1), requested_at=datetime(2025, 7, 1)
            ),
        ],
        "bar_files": [
            make_download(
                "NEW_raw_data.csv",
                f"\ufeff{CSV_HEADER}\r\n{line}\r\n\r\n{CSV_HEADER}\r\n{line},9\r\n{line[:30]}",
            ),
            make_download(
                "NEW_raw_data.csv",
                f"{CSV_HEADER}\n{line.replace('1.5', 'NaN')}\n",
                datetime(2025, 6, 2),
            ),
            make_download(
                "RISING_raw_data.csv",
                "Volume,Note,Close,Low,High,Open,Date\n7,x,1e1,.5,+2.,,2023-09-01",
            ),
            make_download(
                "JUNK_raw_data.csv",
                f"{CSV_HEADER}\n{line.replace(',10,', ',1.0,')}\n{line.replace(',10,', ', 1,')}",
            ),
            make_download("PAGE_raw_data.csv", "<html>Too many requests</html>"),
            make_download("EMPTY_raw_data.csv", ""),
            make_download("NULL_raw_data.csv", None),
            make_download("_raw_data.csv", f"{CSV_HEADER}\n{line}"),
        ],
    }
