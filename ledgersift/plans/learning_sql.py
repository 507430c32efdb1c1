"""DuckDB reference SQL for the next-close model, the only ML query with a closed-form solution."""

from ledgersift.plans.inputs_sql import CLOSES

NEXT_CLOSE_MODEL = f"""
    WITH examples AS (
        SELECT symbol, close_price, lag(close_price) OVER series AS last_close,
            ln(close_price / last_close) AS next_return,
            ln(last_close / lag(close_price, 2) OVER series) AS last_return,
            avg(close_price) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS moving_avg,
            row_number() OVER series - 3 <= 4 * (count(*) OVER (PARTITION BY symbol) - 3) // 5 AS trains
        FROM {CLOSES} WINDOW series AS (PARTITION BY symbol ORDER BY bar_time)
        QUALIFY row_number() OVER series > 3
    ), lines AS (
        SELECT symbol, regr_slope(next_return, last_return) AS slope,
            regr_intercept(next_return, last_return) AS intercept
        FROM examples WHERE trains GROUP BY symbol
        HAVING count(*) >= 20 AND min(last_return) < max(last_return)
    )
    SELECT symbol, slope, intercept, count(*) AS test_count,
        sqrt(avg((last_close * exp(intercept + slope * last_return) - close_price) ** 2)) AS model_rmse,
        sqrt(avg((moving_avg - close_price) ** 2)) AS moving_avg_rmse
    FROM examples JOIN lines USING (symbol) WHERE NOT trains GROUP BY 1, 2, 3"""
