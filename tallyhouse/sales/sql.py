"""What the sales queries compute, stated as DuckDB SQL over the raw table `sales_extracts`.

The statements favour plainness over speed. The tests compare each query with its statement.
"""

from __future__ import annotations

from tallyhouse.functions import sql

_FIELDS = (
    "order_id, product, quantity_ordered, price_each, order_date, purchase_address"
)
_IS_BLANK = f"concat({_FIELDS}) = ''"
_WELL_SHAPED = r"regexp_full_match(order_date, '\d\d/\d\d/\d\d \d\d:\d\d')"
_EXCLUDED_TIME = "'01/28/19 14:15'"
_CENTURY = "if(substr(order_date, 7, 2) <= '69', '20', '19')"
_ORDER_TS = (
    f"try_strptime(order_date[:6] || {_CENTURY} || order_date[7:], '%m/%d/%Y %H:%M')"
)
_CITY = sql.trim_spaces(
    "if(contains(purchase_address, ','), split_part(purchase_address, ',', 2), purchase_address)"
)
_NAME = sql.ascii_lower("product")
_LAST_WORD = "string_split(product, ' ')[-1]"
_CATEGORY = f"""CASE
    WHEN regexp_matches({_NAME}, 'headphones|monitor') THEN {_LAST_WORD}
    WHEN contains({_NAME}, 'batteries') THEN 'Batteries'
    WHEN regexp_matches({_NAME}, 'cable|laptop|tv|phone|dryer|machine') THEN {_LAST_WORD} END"""
_VALUE = "quantity * CAST(price_each AS DECIMAL(24, 2))"
_REVENUE = f"{sql.money_sum(_VALUE)} AS revenue"

_TABLES = f"""
    WITH merged AS (SELECT DISTINCT {_FIELDS} FROM sales_extracts),
    kept AS (
        FROM merged
        WHERE NOT {_IS_BLANK}
            AND (order_date IS NULL OR ({_WELL_SHAPED} AND order_date <> {_EXCLUDED_TIME}))),
    typed AS (
        SELECT {sql.parse_integer("order_id", "BIGINT")} AS order_id, product,
            {sql.parse_integer("quantity_ordered")} AS quantity,
            {sql.parse_money("price_each")} AS price_each, {_ORDER_TS} AS order_ts, purchase_address
        FROM kept),
    sales AS (
        SELECT order_id, {_CATEGORY} AS product, quantity, price_each, order_ts, {_CITY} AS city
        FROM typed),
    in_scope AS (SELECT * FROM sales WHERE year(order_ts) IS DISTINCT FROM 2020)
"""

MERGED_LINES = f"{_TABLES} SELECT * FROM merged"
TYPED_LINES = f"{_TABLES} SELECT * FROM typed"
CLEAN_LINES = f"{_TABLES} SELECT * FROM sales"
IN_SCOPE_LINES = f"{_TABLES} SELECT * FROM in_scope"
DUPLICATE_AUDIT = sql.select_excess_duplicates("sales_extracts", _FIELDS, allowed=1)

DATE_FORMAT_VIOLATIONS = f"""{_TABLES}
    SELECT order_date FROM merged WHERE NOT {_IS_BLANK} AND NOT {_WELL_SHAPED}"""

CATEGORY_PREVIEW = f"""{_TABLES}
    SELECT product, {_CATEGORY} AS product_new, count(*) AS n_lines FROM typed GROUP BY product"""

ORDER_TIME_PREVIEW = f"""{_TABLES}
    SELECT order_date, {_ORDER_TS} AS order_ts, count(*) AS n_lines FROM merged
    WHERE NOT {_IS_BLANK} AND (order_date IS NULL OR {_WELL_SHAPED}) GROUP BY order_date"""

STANDARDIZED_TOTALS = f"""{_TABLES},
    by_city AS ({sql.standardize_labels("sales", "city")})
    SELECT ['city_product', 'city', 'product', 'all'][grouping(city, product) + 1] AS grain,
        city, product, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units, {_REVENUE}
    FROM ({sql.standardize_labels("by_city", "product")}) GROUP BY CUBE (city, product)"""

CLEANING_OUTCOMES = f"""
    WITH fates AS (
        SELECT CASE
            WHEN row_number() OVER (PARTITION BY {_FIELDS}) > 1 THEN 'duplicate'
            WHEN {_IS_BLANK} THEN 'blank'
            WHEN NOT {_WELL_SHAPED} THEN 'malformed_date'
            WHEN order_date = {_EXCLUDED_TIME} THEN 'excluded_time'
            WHEN {_ORDER_TS} IS NULL THEN 'kept_without_time'
            ELSE 'kept' END AS fate
        FROM sales_extracts)
    SELECT outcome, count(fate) AS n_rows
    FROM (VALUES ('duplicate'), ('blank'), ('malformed_date'), ('excluded_time'),
        ('kept_without_time'), ('kept')) AS outcomes(outcome)
    LEFT JOIN fates ON fate = outcome GROUP BY outcome"""

CONVERSION_LOSSES = sql.count_conversion_failures(
    "sales_extracts",
    {
        "order_id": sql.parse_integer("order_id", "BIGINT"),
        "quantity_ordered": sql.parse_integer("quantity_ordered"),
        "price_each": sql.parse_money("price_each"),
        "order_date": f"if({_WELL_SHAPED}, {_ORDER_TS}, NULL)",
    },
)

_RAW_VALUE = f"""{sql.parse_integer("quantity_ordered")}
    * CAST({sql.parse_money("price_each")} AS DECIMAL(24, 2))"""

NEAR_DUPLICATES = f"""{_TABLES},
    normalized AS (SELECT lower({sql.trim_spaces("COLUMNS(*)")}) FROM kept)
    SELECT {_FIELDS}, count(*) AS n_forms,
        {sql.money_sum(_RAW_VALUE)} - max({_RAW_VALUE}) AS surplus_revenue
    FROM normalized GROUP BY {_FIELDS} HAVING n_forms > 1"""

LATE_ARRIVALS = f"""
    WITH first_seen AS (
        SELECT CAST(date_trunc('month', {_ORDER_TS}) AS DATE) AS order_month, {_RAW_VALUE} AS value,
            min({sql.parse_iso_date("(extract_month || '-01')")}) AS arrived
        FROM sales_extracts WHERE {_WELL_SHAPED} AND order_date <> {_EXCLUDED_TIME}
        GROUP BY {_FIELDS})
    SELECT order_month, CAST(date_diff('month', order_month, arrived) AS INTEGER) AS months_late,
        count(*) AS n_lines, {sql.money_sum("value")} AS revenue
    FROM first_seen WHERE order_month IS NOT NULL GROUP BY ALL"""

LOAD_LOG = f"""
    WITH numbered AS (
        SELECT extract_month,
            row_number() OVER (PARTITION BY {_FIELDS} ORDER BY extract_month) AS copy_number
        FROM sales_extracts),
    loads AS (
        SELECT extract_month, count(*) AS n_read, count(*) FILTER (copy_number = 1) AS n_inserted
        FROM numbered GROUP BY extract_month)
    SELECT *, n_read - n_inserted AS n_skipped,
        CAST(sum(n_inserted) OVER (ORDER BY extract_month) AS BIGINT) AS n_stored
    FROM loads"""

REVENUE_BY_CITY = f"{_TABLES} SELECT city, {_REVENUE} FROM sales GROUP BY city"
REVENUE_BY_CITY_IN_SCOPE = (
    f"{_TABLES} SELECT city, {_REVENUE} FROM in_scope GROUP BY city"
)

TOP_CITY_SHARE = f"""
    SELECT city, {sql.ratio("100 * revenue", "sum(revenue) OVER ()")} AS revenue_pct
    FROM ({REVENUE_BY_CITY}) ORDER BY revenue_pct DESC NULLS LAST, city NULLS FIRST LIMIT 3"""

EVENING_BY_CITY = f"""{_TABLES}
    SELECT city, CAST(hour(order_ts) AS INTEGER) AS order_hour, count(quantity) AS n_lines
    FROM sales WHERE hour(order_ts) BETWEEN 17 AND 21 GROUP BY ALL"""

ORDER_TOTALS = f"{_TABLES} SELECT order_id, {_REVENUE} FROM sales GROUP BY order_id"

ORDER_TOTALS_MAX_QUANTITY = f"""{_TABLES}
    SELECT order_id, max(quantity) AS max_quantity, {_REVENUE} FROM in_scope GROUP BY order_id"""

LINES_PER_CHECKOUT = f"""{_TABLES}
    SELECT order_ts, purchase_address, count(order_id) AS n_lines FROM typed GROUP BY ALL"""

UNITS_BY_PRODUCT = f"""{_TABLES}
    SELECT product, CAST(sum(quantity) AS BIGINT) AS units FROM sales GROUP BY product"""

LINES_BY_PRODUCT = f"""{_TABLES}
    SELECT product, count(order_id) AS n_lines FROM in_scope GROUP BY product"""

REVENUE_BY_PRODUCT = f"{_TABLES} SELECT product, {_REVENUE} FROM sales GROUP BY product"
TOP_PRODUCT = f"{REVENUE_BY_PRODUCT} ORDER BY revenue DESC NULLS LAST, product NULLS FIRST LIMIT 1"
BOTTOM_PRODUCT = (
    f"{REVENUE_BY_PRODUCT} ORDER BY revenue NULLS FIRST, product NULLS FIRST LIMIT 1"
)

PRODUCT_SHARE = f"""
    SELECT product, revenue,
        sign(cents) * sign(total) * ((20000 * abs(cents) + abs(total)) // (2 * abs(total)))
            / CAST(100 AS DOUBLE) AS revenue_pct
    FROM (SELECT *, nullif(sum(cents) OVER (), 0) AS total
        FROM (SELECT *, CAST(revenue * 100 AS HUGEINT) AS cents FROM ({REVENUE_BY_PRODUCT})))"""

BULK_REVENUE = f"""{_TABLES}
    SELECT product, quantity, {_REVENUE} FROM sales WHERE quantity > 1 GROUP BY ALL"""

PRICE_RANGE = f"""{_TABLES}
    SELECT product, max(price_each) AS max_price, min(price_each) AS min_price
    FROM in_scope GROUP BY product"""

TOP_COMPANION = f"""{_TABLES},
    cables AS (SELECT order_id FROM sales WHERE {_NAME} = 'cable'),
    others AS (SELECT order_id, product FROM sales WHERE {_NAME} <> 'cable')
    SELECT 'Cable' AS main_product, product AS associated_product, count(*) AS pair_frequency
    FROM others JOIN cables USING (order_id)
    GROUP BY product ORDER BY pair_frequency DESC, product LIMIT 1"""

BY_HOUR = f"""{_TABLES}
    SELECT CAST(hour(order_ts) AS INTEGER) AS order_hour, {_REVENUE}, count(*) AS n_lines
    FROM sales GROUP BY ALL"""

MORNING_AVG_QUANTITY = f"""{_TABLES}
    SELECT avg(quantity) AS avg_quantity FROM sales WHERE hour(order_ts) BETWEEN 8 AND 12"""

BY_WEEKDAY = f"""{_TABLES}
    SELECT dayname(order_ts) AS day_name, count(quantity) AS n_lines FROM sales GROUP BY ALL"""

WEEKEND_SPLIT = f"""{_TABLES}
    SELECT if(isodow(order_ts) >= 6, 'Weekend', 'Weekday') AS day_type, {_REVENUE}
    FROM sales GROUP BY ALL"""

BY_DAY_OF_MONTH = f"""{_TABLES}
    SELECT CAST(day(order_ts) AS INTEGER) AS day_of_month, {_REVENUE}, count(*) AS n_lines
    FROM sales GROUP BY ALL"""

BY_MONTH = f"""{_TABLES}
    SELECT monthname(order_ts) AS month_name, count(*) AS n_lines, {_REVENUE}
    FROM sales GROUP BY ALL"""

LINES_BY_MONTH = f"""{_TABLES}
    SELECT monthname(order_ts) AS month_name, count(order_id) AS n_lines FROM sales GROUP BY ALL"""

BEST_MONTH = f"""{_TABLES}
    SELECT monthname(order_ts) AS month_name, {_REVENUE} FROM in_scope GROUP BY ALL
    ORDER BY revenue DESC NULLS LAST, month_name NULLS FIRST LIMIT 1"""

MONTH_PRODUCT_CITY = f"""{_TABLES}
    SELECT CAST(month(order_ts) AS INTEGER) AS month_number, product, city, {_REVENUE}
    FROM in_scope GROUP BY ALL"""

REVENUE_BY_YEAR = f"""{_TABLES}
    SELECT CAST(year(order_ts) AS INTEGER) AS order_year, {_REVENUE} FROM in_scope GROUP BY ALL"""

IN_MONTH = f"{CLEAN_LINES} WHERE month(order_ts) = 12"
EARLY_DAYS = f"{CLEAN_LINES} WHERE day(order_ts) <= 9"

CITY_PROFILE = f"""{_TABLES},
    lines AS (SELECT *, hour(order_ts) AS h FROM sales WHERE order_id IS NOT NULL),
    hourly AS (
        SELECT city, h, count(DISTINCT order_id) AS n FROM lines WHERE h IS NOT NULL GROUP BY ALL)
    SELECT city, count(DISTINCT order_id) AS n_orders,
        {sql.ratio(f"sum({_VALUE})", "count(DISTINCT order_id)")} AS avg_order_value,
        CAST(sum({_VALUE}) FILTER (h BETWEEN 8 AND 12) AS DOUBLE)
            / count(DISTINCT order_id) FILTER (h BETWEEN 8 AND 12) AS morning_avg_order_value,
        count(DISTINCT order_id) FILTER (h BETWEEN 17 AND 21) AS evening_orders,
        (SELECT CAST(first(h ORDER BY n DESC, h) AS INTEGER) FROM hourly
            WHERE hourly.city IS NOT DISTINCT FROM lines.city) AS peak_hour,
        count(DISTINCT product) AS n_products
    FROM lines GROUP BY city"""

PRICE_QUANTITY_STATS = f"""{_TABLES}
    SELECT grouping(product) = 1 AS is_total, product, count(*) AS n_lines,
        avg(quantity) AS avg_quantity, stddev_samp(price_each) AS price_stddev,
        CASE WHEN count(DISTINCT price_each) > 1 AND count(DISTINCT quantity) > 1
            THEN corr(price_each, quantity) END AS price_quantity_corr
    FROM sales WHERE {_VALUE} IS NOT NULL GROUP BY ROLLUP (product)"""

UNDERPERFORMING_PRODUCTS = f"""{_TABLES},
    products AS (
        SELECT product, CAST(sum(quantity) AS BIGINT) AS units, {_REVENUE}
        FROM sales WHERE product IS NOT NULL GROUP BY product HAVING revenue IS NOT NULL)
    SELECT *, median(CAST(units AS DOUBLE)) OVER () AS median_units,
        median(CAST(revenue AS DOUBLE)) OVER () AS median_revenue
    FROM products QUALIFY units < median_units AND revenue < median_revenue"""

MONTH_DRIVERS = f"""{_TABLES},
    lines AS (
        SELECT *, CAST(month(order_ts) AS INTEGER) AS month_number FROM in_scope
        WHERE order_ts IS NOT NULL AND {_VALUE} IS NOT NULL),
    months AS (SELECT month_number, {_REVENUE} FROM lines GROUP BY ALL),
    extremes AS (
        (SELECT 'best' AS extreme, * FROM months ORDER BY revenue DESC, month_number LIMIT 1)
        UNION ALL (SELECT 'worst', * FROM months ORDER BY revenue, month_number LIMIT 1)),
    earners AS (
        SELECT month_number, 'product' AS driver_kind, product AS driver, {_REVENUE}
        FROM lines GROUP BY month_number, product
        UNION ALL
        SELECT month_number, 'city', city, {_REVENUE} FROM lines GROUP BY month_number, city)
    SELECT extreme, driver_kind, month_number, extremes.revenue AS month_revenue, driver,
        earners.revenue AS driver_revenue
    FROM extremes JOIN earners USING (month_number)
    QUALIFY row_number() OVER (
        PARTITION BY extreme, driver_kind ORDER BY earners.revenue DESC, driver NULLS FIRST) = 1"""

BASKET_PAIRS = f"""{_TABLES},
    lines AS (SELECT * FROM sales WHERE order_id IS NOT NULL AND product IS NOT NULL),
    holding AS (SELECT product, count(DISTINCT order_id) AS n FROM lines GROUP BY product),
    pairs AS (
        SELECT a.product AS main_product, b.product AS associated_product,
            count(DISTINCT order_id) AS n_orders, count(*) AS pair_frequency
        FROM lines a JOIN lines b USING (order_id) WHERE a.product <> b.product GROUP BY ALL)
    SELECT pairs.*, n_orders / a.n AS confidence,
        confidence / (b.n / (SELECT count(DISTINCT order_id) FROM lines)) AS lift
    FROM pairs
    JOIN holding a ON a.product = main_product JOIN holding b ON b.product = associated_product"""

ORDERS_BY_PRODUCT = f"""{_TABLES}
    SELECT product, count(DISTINCT order_id) AS n_orders FROM sales GROUP BY product"""

BUYER_TOTALS = f"""{_TABLES}
    SELECT purchase_address, count(DISTINCT order_id) AS n_orders,
        {sql.money_sum(f"coalesce({_VALUE}, 0)")} AS revenue
    FROM typed WHERE order_id IS NOT NULL AND purchase_address <> '' GROUP BY ALL"""

BUYER_VALUE = f"""
    SELECT count(*) AS n_buyers, count(*) FILTER (n_orders > 1) AS n_repeat_buyers,
        avg(revenue) AS revenue_per_buyer,
        {sql.ratio("sum(revenue)", "sum(n_orders)")} AS revenue_per_order
    FROM ({BUYER_TOTALS})"""

_DATED_LINES = f"""{_TABLES},
    dated AS (
        SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, order_id,
            nullif(purchase_address, '') AS buyer, {_CITY} AS city
        FROM typed WHERE order_ts IS NOT NULL)
"""

_CREDIBLE_LINES = f"""{_DATED_LINES},
    credible AS (FROM dated WHERE year(order_month) NOT IN (1970, 2069))"""

MONTHLY_BUYERS = f"""{_CREDIBLE_LINES},
    firsts AS (SELECT buyer, min(order_month) AS first_month FROM credible GROUP BY buyer)
    SELECT order_month, count(DISTINCT buyer) AS n_buyers,
        count(DISTINCT buyer) FILTER (order_month = first_month) AS n_new,
        n_buyers - n_new AS n_returning
    FROM credible JOIN firsts USING (buyer) GROUP BY order_month"""

COHORT_RETENTION = f"""{_CREDIBLE_LINES},
    firsts AS (
        SELECT buyer, min(order_month) AS first_month,
            count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
        FROM credible WHERE buyer IS NOT NULL GROUP BY buyer)
    SELECT first_month,
        CAST(date_diff('month', first_month, order_month) AS INTEGER) AS months_later,
        count(DISTINCT buyer) AS n_buyers, 100 * n_buyers / max(cohort_size) AS retained_pct
    FROM credible JOIN firsts USING (buyer) GROUP BY first_month, order_month"""

EXACT_CUSTOMERS = f"""{_DATED_LINES}
    SELECT order_month, grouping(city) = 1 AS all_cities, city, count(*) AS n_lines,
        count(DISTINCT order_id) AS n_orders, count(DISTINCT buyer) AS n_buyers
    FROM dated GROUP BY order_month, ROLLUP (city)"""

_REPORTS_WITH_REVENUE = {
    "sales_revenue_by_city": REVENUE_BY_CITY,
    "sales_order_totals": ORDER_TOTALS,
    "sales_revenue_by_product": REVENUE_BY_PRODUCT,
    "sales_top_product": TOP_PRODUCT,
    "sales_by_hour": BY_HOUR,
    "sales_by_day_of_month": BY_DAY_OF_MONTH,
    "sales_bottom_product": BOTTOM_PRODUCT,
    "sales_product_share": PRODUCT_SHARE,
    "sales_bulk_revenue": BULK_REVENUE,
    "sales_weekend_split": WEEKEND_SPLIT,
    "sales_by_month": BY_MONTH,
    "sales_best_month": BEST_MONTH,
    "sales_month_product_city": MONTH_PRODUCT_CITY,
    "sales_revenue_by_year": REVENUE_BY_YEAR,
    "sales_revenue_by_city_in_scope": REVENUE_BY_CITY_IN_SCOPE,
    "sales_order_totals_max_quantity": ORDER_TOTALS_MAX_QUANTITY,
}
_REPORTS_WITHOUT_REVENUE = {
    "sales_units_by_product": UNITS_BY_PRODUCT,
    "sales_evening_by_city": EVENING_BY_CITY,
    "sales_top_companion": TOP_COMPANION,
    "sales_by_weekday": BY_WEEKDAY,
    "sales_morning_avg_quantity": MORNING_AVG_QUANTITY,
    "sales_top_city_share": TOP_CITY_SHARE,
    "sales_lines_by_month": LINES_BY_MONTH,
    "sales_price_range": PRICE_RANGE,
    "sales_lines_by_product": LINES_BY_PRODUCT,
}
STORED_REPORTS = {**_REPORTS_WITH_REVENUE, **_REPORTS_WITHOUT_REVENUE}

CONTROL_TOTALS = " UNION ALL ".join(f"""SELECT '{name}' AS report, count(*) AS n_rows,
        {sql.money_sum("revenue" if name in _REPORTS_WITH_REVENUE else "NULL")} AS revenue_total
    FROM ({statement})""" for name, statement in STORED_REPORTS.items())
