"""The workbook (flash) build: decoded sheet rows to cleaned closed-deal rows.

Input is one row per workbook row, ``(file, upload_id, sheet, row_no, cells)``, where
``cells`` is ``array<struct<kind, text>>`` in column order. Row 1 of the data sheet holds
the headers, so each file's header texts are resolved to positions once (one small row
per file) and every data row reads its 49 fields with ``get(cells, position)``. All
coercion is native column expressions. The per-file position table grows with the
number of uploaded files, so it carries no broadcast hint: AQE measures it at runtime
and broadcasts it when it is small, else joins by a shuffle on ``file``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.config import (
    AMOUNT_FIELDS, DATE_FIELDS, PENDING_STAGES, TEXT_FIELDS, WON_STAGES, FlashConfig,
)
from closebook.functions import cells as C
from closebook.schemas import FLASH_COLUMNS, conform


def header_positions(sheet_rows: DataFrame, sheets: tuple[str, ...], header_row: int = 1) -> DataFrame:
    """``(file, sheet, header, position)``: each header text's last column position.

    Header text is stripped of outer Unicode whitespace; case and inner spaces count.
    Empty cells are skipped; when a text repeats, the last column wins.
    """
    rows = sheet_rows.where((F.col("row_no") == header_row) & F.col("sheet").isin(list(sheets)))
    cells = rows.select("file", "sheet", F.posexplode("cells").alias("position", "cell"))
    return (
        cells.where(F.col("cell").isNotNull() & F.col("cell.text").isNotNull())
        .groupBy("file", "sheet", C.strip_unicode(F.col("cell.text")).alias("header"))
        .agg(F.max("position").cast("int").alias("position"))
    )


def file_catalog(sheet_rows: DataFrame, cfg: FlashConfig = FlashConfig()) -> DataFrame:
    """One row per file: its upload, its data sheet (or null), header validation and row count.

    ``status`` is ``missing_sheet``, ``missing_columns`` or ``loaded``; ``missing`` lists
    every absent required header, sorted; ``positions`` maps header text to column.
    """
    sheets = list(cfg.data_sheets)
    per_sheet = sheet_rows.groupBy("file", "sheet").agg(
        F.max("upload_id").alias("upload_id"),
        F.count_if(F.col("row_no") >= cfg.first_data_row).alias("data_rows"),
    )
    files = per_sheet.groupBy("file").agg(
        F.max("upload_id").alias("upload_id"),
        F.max(F.when(F.col("sheet").isin(sheets), F.col("sheet"))).alias("data_sheet"),
    )
    counts = per_sheet.select("file", F.col("sheet").alias("data_sheet"), F.col("data_rows").alias("rows_in"))
    headers = (
        header_positions(sheet_rows, cfg.data_sheets, cfg.header_row)
        .groupBy("file", F.col("sheet").alias("data_sheet"))
        .agg(F.map_from_entries(F.collect_list(F.struct("header", "position"))).alias("positions"))
    )
    required = F.array(*[F.lit(h) for h in cfg.headers.values()])
    missing = F.array_sort(F.array_except(required, F.coalesce(F.map_keys("positions"), F.array().cast("array<string>"))))
    out = files.join(counts, ["file", "data_sheet"], "left").join(headers, ["file", "data_sheet"], "left")
    status = (
        F.when(F.col("data_sheet").isNull(), F.lit("missing_sheet"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
        .otherwise(F.lit("loaded"))
    )
    return out.select(
        "file", "upload_id", "data_sheet", status.alias("status"),
        F.when(F.col("data_sheet").isNotNull() & (F.size(missing) > 0), missing)
        .otherwise(F.array().cast("array<string>")).alias("missing"),
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        "positions",
    )


def bound_rows(sheet_rows: DataFrame, catalog: DataFrame, cfg: FlashConfig = FlashConfig(),
               statuses: tuple[str, ...] = ("loaded",)) -> DataFrame:
    """Data rows of files in ``statuses`` with one cell column ``c_<field>`` per field."""
    # Headers are looked up once per file: 49 lookups in a row's generated code are too much for the JVM to compile.
    headers = ", ".join(map(C.sql_string, cfg.headers.values()))
    files = catalog.where(F.col("status").isin(list(statuses))).selectExpr(
        "file", "data_sheet AS sheet", f"transform(array({headers}), h -> try_element_at(positions, h)) AS places",
    )
    rows = sheet_rows.where(F.col("row_no") >= cfg.first_data_row).select(
        "file", "upload_id", "sheet", "row_no", "cells",
    )
    joined = rows.join(files, ["file", "sheet"], "inner")
    cells = [f"get(cells, places[{i}]) AS c_{name}" for i, name in enumerate(cfg.headers)]
    return joined.selectExpr("file", "upload_id", "sheet", "row_no", "cells", *cells)


def coerce_fields(bound: DataFrame) -> DataFrame:
    """Typed field values of bound rows, before any stage or cutoff filter.

    Text: stripped, with empty, zero and false cells as null; tier and channel labels are
    normalised. Dates: ``to_day``. Amounts: ``to_amount`` (unreadable gives 0).
    """
    text = {f: C.clean_text_sql(f"c_{f}") for f in TEXT_FIELDS}
    text["tier"] = C.tier_sql(text["tier"])
    text["fulfillment_channel"] = C.channel_sql(text["fulfillment_channel"])
    dates = {f: C.day_sql(f"c_{f}") for f in DATE_FIELDS}
    amounts = {f: C.amount_sql(f"c_{f}") for f in AMOUNT_FIELDS}
    return bound.selectExpr(
        "file", "upload_id", "sheet", "row_no",
        *[f"{sql} AS {name}" for name, sql in {**text, **dates, **amounts}.items()],
    )


def is_blank_row(cells: str = "cells") -> Column:
    """A row whose every cell is empty, ``""``, a numeric zero or false.

    A row with a closed stage label always has a truthy stage cell, so the deal filter
    never needs this (a higher-order function, evaluated outside generated code); it
    serves reports that list blank rows.
    """
    return F.expr(C.blank_row_sql(cells))


def _date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def deal_rows(coerced: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Closed deals of the sheets, in the flash bookings shape.

    Keeps rows whose stripped stage is exactly a won or pending label (case counts) and
    whose month-end date is known and on or before ``cutoff``; such a row is never blank.
    Repeated rows stay. ``period`` is the first day of the ``eom`` month.
    """
    kept = coerced.where(
        F.col("stage").isin(list(WON_STAGES + PENDING_STAGES))
        & F.col("eom").isNotNull()
        & (F.col("eom") <= _date(cutoff))
    )
    out = kept.withColumns({
        "is_closed_won": F.col("stage").isin(list(WON_STAGES)),
        "is_closed_pending": F.col("stage").isin(list(PENDING_STAGES)),
        "data_source": F.lit("flash"),
        "period": F.trunc("eom", "MM"),
    })
    return conform(out, FLASH_COLUMNS + ["row_no"])


def flash_deals(sheet_rows: DataFrame, cutoff: dt.date | str, cfg: FlashConfig = FlashConfig(),
                catalog: DataFrame | None = None) -> DataFrame:
    """Deal rows of every file that passes validation (bookings columns plus ``row_no``)."""
    catalog = file_catalog(sheet_rows, cfg) if catalog is None else catalog
    return deal_rows(coerce_fields(bound_rows(sheet_rows, catalog, cfg)), cutoff)


def ingest_audit(catalog: DataFrame, deals: DataFrame) -> DataFrame:
    """One audit row per file: validation status, rows in and out, stage counts, periods."""
    per_file = deals.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if("is_closed_won").alias("won_rows"),
        F.count_if("is_closed_pending").alias("pending_rows"),
        F.array_sort(F.collect_set("eom")).alias("periods"),
    )
    out = catalog.join(per_file, "file", "left")
    return out.select(
        "file", "upload_id", "data_sheet", "status", "missing", "rows_in",
        F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"),
        F.coalesce("won_rows", F.lit(0)).cast("bigint").alias("won_rows"),
        F.coalesce("pending_rows", F.lit(0)).cast("bigint").alias("pending_rows"),
        F.coalesce("periods", F.array().cast("array<date>")).alias("periods"),
    )
