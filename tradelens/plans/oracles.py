"""Reference SQL of the jobs, for DuckDB over the raw tables (each a view under its name).

Each statement states what one job returns with its default parameters, in
plain SQL written independently of the Spark plans; tests compare the two.
Money sums use decimals with six places, as the jobs do, so totals do not
depend on summation order. Time parts are taken from epoch microseconds, so
they are UTC whatever the session zone.
"""

from __future__ import annotations

import datetime as dt

# ---------------------------------------------------------------- shared parts

ROUND2 = "(round_even(({x}) * 100, 0) / 100 + CAST(0 AS DOUBLE))"


def round2(x: str) -> str:
    """SQL for two decimals, ties to even on the scaled double, -0.0 cleared."""
    return ROUND2.format(x=x)


CATALOG_CTE = """
catalog AS (
  SELECT t.type_id, t.group_id, t.type_name,
         CASE WHEN t.description = 'None' THEN NULL ELSE t.description END AS description,
         t.mass, COALESCE(p.volume, t.volume) AS volume, t.capacity, t.portion_size, t.race_id,
         t.base_price, t.published, t.market_group_id, t.icon_id, t.sound_id, t.graphic_id
  FROM item_types t LEFT JOIN packed_volumes p ON p.type_id = t.type_id
  WHERE t.published AND t.market_group_id IS NOT NULL AND t.type_name IS NOT NULL
    AND t.type_name <> 'None'
    AND NOT contains(t.type_name, 'SKIN') AND NOT contains(t.type_name, 'Blueprint')
    AND NOT contains(t.type_name, 'Formula') AND NOT contains(t.type_name, 'Men''s')
    AND NOT contains(t.type_name, 'Women''s') AND NOT contains(t.type_name, 'Proving')
    AND NOT contains(t.type_name, 'Cerebral Accelerator')
    AND NOT contains(t.type_name, 'skill accelerator') AND NOT contains(t.type_name, 'Hunt')
)"""

MARKETS_CTE = """
markets AS (
  SELECT l.location_id, l.name, l.type_id, l.is_station, l.system_id, s.region_id, s.region_name
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY is_station DESC) AS rn
        FROM locations WHERE is_station OR type_id BETWEEN 91001 AND 91008) l
  LEFT JOIN solar_systems s ON s.system_id = l.system_id
  WHERE l.rn = 1
)"""

BOOK_CTE = """
own_locations AS (SELECT DISTINCT location_id FROM market_orders WHERE region_id IS NULL),
book AS (
  SELECT o.* FROM market_orders o
  WHERE o.region_id IS NULL
     OR o.location_id NOT IN (SELECT location_id FROM own_locations)
),
book_stock AS (
  SELECT location_id, type_id, CAST(sum(volume_remain) AS BIGINT) AS stock_remaining,
         min(price) AS min_price,
         arg_min_null(expires, (page, order_id, expires IS NULL, expires)) AS expires,
         count(*) AS order_count, min(expires) AS earliest_expiry
  FROM book WHERE NOT is_buy_order GROUP BY location_id, type_id
)"""

REGION_SELLS_CTE = """
region_sells AS (
  SELECT * FROM market_orders WHERE region_id IS NOT NULL AND NOT is_buy_order
)"""

ROUTE_CTE = """
hub_location AS (
  SELECT location_id FROM region_sells GROUP BY location_id
  ORDER BY count(*) DESC, location_id LIMIT 1
),
hub_system AS (
  SELECT system_id FROM region_sells
  WHERE location_id = (SELECT location_id FROM hub_location)
  GROUP BY system_id ORDER BY count(*) DESC, system_id LIMIT 1
),
hub_region AS (
  SELECT region_id FROM solar_systems WHERE system_id = (SELECT system_id FROM hub_system)
),
hub_station AS (
  SELECT location_id FROM region_sells
  WHERE system_id = (SELECT system_id FROM hub_system)
  GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1
),
destination AS (
  SELECT m.location_id, m.region_id
  FROM markets m
  LEFT JOIN (SELECT location_id, count(*) AS n FROM market_orders
             WHERE region_id IS NULL AND NOT is_buy_order GROUP BY location_id) c
    ON c.location_id = m.location_id
  WHERE NOT m.is_station AND m.region_id IS DISTINCT FROM (SELECT region_id FROM hub_region)
  ORDER BY COALESCE(c.n, 0) DESC, m.location_id LIMIT 1
)"""


def history_window_cte(first: str, last: str) -> str:
    """SQL for the history rows dated first..last."""
    return f"""
window_rows AS (
  SELECT date, region_id, type_id, average, volume FROM market_history
  WHERE date BETWEEN DATE '{first}' AND DATE '{last}'
)"""


VELOCITY_CTE = """
last_dates AS (
  SELECT region_id, type_id, max(date) AS last_date FROM window_rows
  WHERE average IS NOT NULL GROUP BY region_id, type_id
),
last_avgs AS (
  SELECT w.region_id, w.type_id, max(w.average) AS last_avg
  FROM window_rows w JOIN last_dates d
    ON d.region_id = w.region_id AND d.type_id = w.type_id AND d.last_date = w.date
  WHERE w.average IS NOT NULL GROUP BY w.region_id, w.type_id
),
velocity AS (
  SELECT w.region_id, w.type_id, CAST(sum(w.volume) AS BIGINT) AS agg_vol,
         min(w.date) AS list_date, count(*) AS records,
         """ + round2("any_value(a.last_avg)") + """ AS last_price_avg,
         """ + round2("sum(w.volume) / (DATE '{today}' - min(w.date))") + """ AS velocity,
         """ + round2("count(*) / (DATE '{today}' - min(w.date))") + """ AS sale_chance
  FROM window_rows w LEFT JOIN last_avgs a ON a.region_id = w.region_id AND a.type_id = w.type_id
  GROUP BY w.region_id, w.type_id
)"""


def velocity_ctes(first: str, last: str, today: str) -> str:
    """SQL for the velocity summary of the window first..last, aged to `today`."""
    return history_window_cte(first, last) + "," + VELOCITY_CTE.replace("{today}", today)


def money(x: str) -> str:
    """A term summed exactly, as the jobs do."""
    return f"CAST({x} AS DECIMAL(38,6))"


def hour_of(ts: str) -> str:
    """SQL for the UTC hour of day of a timestamp."""
    return f"CAST((epoch_us({ts}) // 3600000000) % 24 AS INTEGER)"


def weekday_of(ts: str) -> str:
    """SQL for the UTC weekday of a timestamp, Monday = 0."""
    return f"CAST((epoch_us({ts}) // 86400000000 + 3) % 7 AS INTEGER)"


def hour_start_of(ts: str) -> str:
    """SQL for a timestamp truncated to its UTC hour."""
    return f"make_timestamptz((epoch_us({ts}) // 3600000000) * 3600000000)"


EVENTS_CTE = """
index_first AS (
  SELECT killmail_id, zkb.hash AS hash,
         arg_min_null(system_id, (page, system_id)) AS system_id,
         arg_min_null(zkb.total_value, (page, system_id)) AS total_value,
         arg_min_null(zkb.npc, (page, system_id)) AS npc,
         arg_min_null(zkb.solo, (page, system_id)) AS solo
  FROM kill_index WHERE zkb.hash IS NOT NULL GROUP BY killmail_id, zkb.hash
),
detail_first AS (
  SELECT killmail_id, hash, min(killmail_time) AS killmail_time
  FROM kill_details GROUP BY killmail_id, hash
),
events AS (
  SELECT i.killmail_id, i.system_id, d.killmail_time, i.total_value, i.npc, i.solo
  FROM index_first i JOIN detail_first d ON d.killmail_id = i.killmail_id AND d.hash = i.hash
)"""

SERIES_CTE = EVENTS_CTE + """,
counts AS (
  SELECT system_id, """ + hour_start_of("killmail_time") + """ AS hour_start, count(*) AS event_count
  FROM events GROUP BY 1, 2
),
spans AS (SELECT system_id, min(hour_start) AS lo, max(hour_start) AS hi FROM counts GROUP BY 1),
spine AS (
  SELECT system_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM spans
),
series AS (
  SELECT s.system_id, s.hour_start, COALESCE(c.event_count, 0) AS event_count
  FROM spine s LEFT JOIN counts c ON c.system_id = s.system_id AND c.hour_start = s.hour_start
)"""


def pnl_ctes(first_day: str, last_day: str, today: str, plain: bool = False) -> str:
    """Trades of the period, one per transaction, and the realized-profit rows."""
    shelf = ("COALESCE(last_sell - first_sell, 0)" if plain else
             f"CASE WHEN first_sell IS NULL THEN 0 WHEN last_sell = first_sell "
             f"THEN DATE '{today}' - first_sell ELSE last_sell - first_sell END")
    return CATALOG_CTE + f""",
portfolios AS (
  SELECT character_id, COALESCE(link_token, CAST(character_id AS VARCHAR)) AS portfolio_id
  FROM characters
),
trades AS (
  SELECT DISTINCT ON (t.transaction_id) t.*, p.portfolio_id,
         DATE '1970-01-01' + CAST(epoch_us(t.date) // 86400000000 AS INTEGER) AS day
  FROM wallet_transactions t JOIN portfolios p ON p.character_id = t.character_id
  WHERE DATE '1970-01-01' + CAST(epoch_us(t.date) // 86400000000 AS INTEGER)
        BETWEEN DATE '{first_day}' AND DATE '{last_day}'
),
sides AS (
  SELECT portfolio_id, type_id,
    count(DISTINCT CASE WHEN is_buy THEN day END) AS buy_freq,
    count(DISTINCT CASE WHEN NOT is_buy THEN day END) AS sell_freq,
    CAST(COALESCE(sum(CASE WHEN is_buy THEN quantity END), 0) AS BIGINT) AS buy_quantity,
    CAST(COALESCE(sum(CASE WHEN NOT is_buy THEN quantity END), 0) AS BIGINT) AS sell_quantity,
    COALESCE(CAST(sum(CASE WHEN is_buy THEN {money('quantity * unit_price')} END) AS DOUBLE), 0.0)
      AS buy_total_value,
    COALESCE(CAST(sum(CASE WHEN NOT is_buy THEN {money('quantity * unit_price')} END) AS DOUBLE), 0.0)
      AS sell_total_value,
    min(CASE WHEN NOT is_buy THEN day END) AS first_sell,
    max(CASE WHEN NOT is_buy THEN day END) AS last_sell
  FROM trades GROUP BY portfolio_id, type_id
),
pnl0 AS (
  SELECT s.*, CAST({shelf} AS INTEGER) AS shelf_life,
    CASE WHEN buy_quantity = 0 THEN 0.0 ELSE buy_total_value / buy_quantity END AS buy_avg_price,
    CASE WHEN sell_quantity = 0 THEN 0.0 ELSE sell_total_value / sell_quantity END AS sell_avg_price
  FROM sides s
),
pnl1 AS (
  SELECT *, sell_avg_price - buy_avg_price + CAST(0 AS DOUBLE) AS profit_per_item FROM pnl0
),
pnl2 AS (
  SELECT *, profit_per_item * sell_quantity + CAST(0 AS DOUBLE) AS realized_profit FROM pnl1
),
pnl AS (
  SELECT p.portfolio_id, p.type_id, c.type_name, p.shelf_life, p.buy_freq, p.sell_freq,
    p.buy_quantity, p.sell_quantity, p.buy_total_value, p.sell_total_value, p.buy_avg_price,
    p.sell_avg_price, p.profit_per_item, p.realized_profit,
    CASE WHEN p.shelf_life = 0 THEN NULL ELSE p.sell_quantity / p.shelf_life END AS realized_velocity,
    CASE WHEN p.shelf_life = 0 THEN NULL ELSE p.realized_profit / p.shelf_life END AS realized_ppd,
    CASE WHEN p.buy_total_value = 0 THEN NULL
         ELSE p.realized_profit / p.buy_total_value + CAST(0 AS DOUBLE) END AS realized_roi
  FROM pnl2 p JOIN catalog c ON c.type_id = p.type_id
)"""


DEFAULT_PNL = pnl_ctes("2026-10-04", "2026-11-02", "2026-11-02")

OWN_ORDERS_CTE = MARKETS_CTE + """,
own_orders AS (
  SELECT o.*, p.portfolio_id, m.name AS market_name, c.type_name
  FROM character_orders o
  JOIN portfolios p ON p.character_id = o.character_id
  JOIN markets m ON m.location_id = o.location_id
  JOIN catalog c ON c.type_id = o.type_id
)"""

POSITIONS_CTE = DEFAULT_PNL + "," + OWN_ORDERS_CTE + """,
pos0 AS (
  SELECT portfolio_id, type_id, type_name,
         CAST(sum(volume_remain) AS BIGINT) AS volume_remain,
         CAST(sum(""" + money("price * volume_remain") + """) AS DOUBLE) AS remaining_order_value
  FROM own_orders GROUP BY portfolio_id, type_id, type_name
),
pos1 AS (
  SELECT o.*, r.portfolio_id IS NOT NULL AS has_pnl,
         COALESCE(r.buy_avg_price, 0.0) AS buy_avg_price, COALESCE(r.shelf_life, 0) AS shelf_life,
         CASE WHEN o.volume_remain = 0 THEN 0.0
              ELSE o.remaining_order_value / o.volume_remain END AS sell_avg_price
  FROM pos0 o LEFT JOIN pnl r ON r.portfolio_id = o.portfolio_id AND r.type_id = o.type_id
),
pos2 AS (
  SELECT *, CASE WHEN has_pnl THEN sell_avg_price - buy_avg_price + CAST(0 AS DOUBLE)
                 ELSE 0.0 END AS current_profit_per_item
  FROM pos1
),
positions AS (
  SELECT portfolio_id, type_id, type_name, buy_avg_price, sell_avg_price,
    current_profit_per_item,
    current_profit_per_item * volume_remain + CAST(0 AS DOUBLE) AS unrealized_profit,
    remaining_order_value, volume_remain, CAST(shelf_life AS INTEGER) AS shelf_life,
    CASE WHEN NOT has_pnl THEN 0.0
         WHEN buy_avg_price = 0 THEN CASE WHEN current_profit_per_item = 0 THEN 0.0 END
         ELSE current_profit_per_item / buy_avg_price + CAST(0 AS DOUBLE) END AS current_roi
  FROM pos2
)"""

EXPOSURE_CTE = """
exposure AS (
  SELECT portfolio_id, market_name, count(*) AS order_count,
         CAST(sum(""" + money("price * volume_remain") + """) AS DOUBLE) AS unrealized_revenue
  FROM own_orders WHERE market_name IS NOT NULL GROUP BY portfolio_id, market_name
)"""

INVENTORY_CTE = CATALOG_CTE + """,
portfolios AS (
  SELECT character_id, COALESCE(link_token, CAST(character_id AS VARCHAR)) AS portfolio_id
  FROM characters
),
trades AS (
  SELECT DISTINCT ON (t.transaction_id) t.*, p.portfolio_id
  FROM wallet_transactions t JOIN portfolios p ON p.character_id = t.character_id
  WHERE DATE '1970-01-01' + CAST(epoch_us(t.date) // 86400000000 AS INTEGER)
        BETWEEN DATE '2026-10-11' AND DATE '2026-11-02'
),
per AS (
  SELECT portfolio_id, type_id,
    count(CASE WHEN is_buy THEN 1 END) AS stock_freq,
    CAST(sum(CASE WHEN is_buy THEN quantity END) AS BIGINT) AS total_stock,
    CAST(sum(CASE WHEN is_buy THEN """ + money("quantity * unit_price") + """ END) AS DOUBLE) AS total_cost,
    count(CASE WHEN NOT is_buy THEN 1 END) AS sell_freq,
    CAST(COALESCE(sum(CASE WHEN NOT is_buy THEN quantity END), 0) AS BIGINT) AS stock_sold,
    COALESCE(CAST(sum(CASE WHEN NOT is_buy THEN """ + money("quantity * unit_price") + """ END) AS DOUBLE), 0.0)
      AS total_revenue
  FROM trades GROUP BY portfolio_id, type_id
),
listings AS (
  SELECT p.portfolio_id, c.type_name,
         CAST(sum(""" + money("o.price") + """) AS DOUBLE) / count(o.price) AS price,
         CAST(sum(o.volume_remain) AS BIGINT) AS volume_remain,
         CAST(sum(o.volume_total) AS BIGINT) AS volume_total
  FROM character_orders o JOIN portfolios p ON p.character_id = o.character_id
  JOIN catalog c ON c.type_id = o.type_id
  GROUP BY p.portfolio_id, c.type_name
),
inv0 AS (
  SELECT p.*, c.type_name, l.price, l.volume_remain, l.volume_total,
    CASE WHEN p.total_stock = 0 THEN NULL ELSE p.total_cost / p.total_stock END AS abp0,
    CASE WHEN p.stock_sold = 0 THEN NULL ELSE p.total_revenue / p.stock_sold END AS asp0
  FROM per p LEFT JOIN catalog c ON c.type_id = p.type_id
  LEFT JOIN listings l ON l.portfolio_id = p.portfolio_id AND l.type_name = c.type_name
  WHERE p.stock_freq > 0
),
inventory AS (
  SELECT portfolio_id, type_id, type_name, stock_freq, total_stock, total_cost, sell_freq,
    stock_sold, total_revenue, total_stock - stock_sold AS on_hand,
    COALESCE(abp0, 0.0) AS abp, COALESCE(asp0, 0.0) AS asp,
    COALESCE(asp0 - abp0, price - abp0, 0.0) + CAST(0 AS DOUBLE) AS ppi,
    COALESCE(asp0 - abp0, price - abp0, 0.0) * (total_stock - stock_sold) + CAST(0 AS DOUBLE) AS up,
    COALESCE((asp0 - abp0) * stock_sold, 0.0) + CAST(0 AS DOUBLE) AS rp,
    COALESCE(price, 0.0) AS price, COALESCE(volume_remain, 0) AS volume_remain,
    COALESCE(volume_total, 0) AS volume_total
  FROM inv0
)"""


def _opportunities_sql(hub_scope: str, all_markets: bool = False) -> str:
    """Import opportunities with the default route and thresholds."""
    if all_markets:
        routes = """
routes AS (
  SELECT m.location_id, m.region_id AS dest_region_id FROM markets m
  WHERE m.region_id IS DISTINCT FROM (SELECT region_id FROM hub_region)
)"""
    else:
        routes = """
routes AS (SELECT location_id, region_id AS dest_region_id FROM destination)"""
    if hub_scope == "region":
        prices = """
prices AS (
  SELECT type_id, min(price) AS hub_min_price FROM region_sells
  WHERE region_id = (SELECT region_id FROM hub_region) GROUP BY type_id
)"""
    else:
        prices = """
prices AS (
  SELECT type_id, min(price) AS hub_min_price FROM region_sells
  WHERE location_id = (SELECT location_id FROM hub_station) GROUP BY type_id
)"""
    return ("WITH " + CATALOG_CTE + "," + MARKETS_CTE + "," + BOOK_CTE + "," + REGION_SELLS_CTE
            + "," + ROUTE_CTE + "," + velocity_ctes("2026-08-04", "2026-10-31", "2026-11-02")
            + "," + routes + "," + prices + """,
base AS (
  SELECT r.location_id, p.type_id, c.type_name, p.hub_min_price, v.last_price_avg, v.velocity,
         v.sale_chance, v.records, COALESCE(s.stock_remaining, 0) AS stock_remaining,
         COALESCE(s.order_count, 0) AS order_count
  FROM routes r CROSS JOIN prices p
  JOIN catalog c ON c.type_id = p.type_id
  LEFT JOIN velocity v ON v.region_id = r.dest_region_id AND v.type_id = p.type_id
  LEFT JOIN book_stock s ON s.location_id = r.location_id AND s.type_id = p.type_id
  WHERE p.hub_min_price > 0
),
m1 AS (
  SELECT *,
    CASE WHEN velocity IS NULL THEN 0.0
         WHEN velocity = 0 THEN CASE WHEN stock_remaining = 0 THEN 0.0 ELSE 'infinity'::DOUBLE END
         ELSE """ + round2("stock_remaining / velocity") + """ END AS dso,
    CASE WHEN last_price_avg IS NULL THEN 0.0
         ELSE """ + round2("last_price_avg - hub_min_price") + """ END AS ppi
  FROM base
),
m2 AS (
  SELECT location_id, type_id, type_name, hub_min_price,
    COALESCE(last_price_avg, 0.0) AS last_price_avg, COALESCE(velocity, 0.0) AS velocity,
    COALESCE(sale_chance, 0.0) AS sale_chance, COALESCE(records, 0) AS records,
    stock_remaining, order_count, dso, ppi,
    """ + round2("ppi / hub_min_price") + """ AS rr,
    CASE WHEN velocity IS NULL THEN 0.0 ELSE """ + round2("ppi * velocity") + """ END AS ppd
  FROM m1
)
SELECT """ + ("location_id, " if all_markets else "") + """type_id, type_name, hub_min_price,
  last_price_avg, velocity, sale_chance, CAST(records AS BIGINT) AS records,
  CAST(stock_remaining AS BIGINT) AS stock_remaining, CAST(order_count AS BIGINT) AS order_count,
  dso, ppi, rr, ppd
FROM m2
WHERE hub_min_price > 0 AND dso <= 30 AND sale_chance >= 0.03 AND records >= 3 AND ppd >= 0""")


IMPORT_OPPORTUNITIES_SQL = _opportunities_sql("region")
IMPORT_OPPORTUNITIES_STATION_HUB_SQL = _opportunities_sql("station")
OPPORTUNITIES_ALL_MARKETS_SQL = _opportunities_sql("region", all_markets=True)

SHOPPING_LIST_SQL = f"""
WITH opp AS ({IMPORT_OPPORTUNITIES_SQL})
SELECT type_id, type_name, CAST(floor(velocity + 0.5) AS BIGINT) AS quantity,
       type_name || ' ' || CAST(CAST(floor(velocity + 0.5) AS BIGINT) AS VARCHAR) AS line
FROM opp"""


def _basket_sql(single: bool) -> str:
    sold = "floor(o.velocity + 0.5)" if single else "trunc(o.velocity)"
    return f"""
WITH opp AS ({OPPORTUNITIES_ALL_MARKETS_SQL}),
{CATALOG_CTE.strip()},
agg AS (
  SELECT o.location_id, count(*) AS items,
    CAST(sum({money(f"trunc(o.last_price_avg) * {sold}")}) AS DOUBLE) AS revenue,
    CAST(sum({money("o.hub_min_price * floor(o.velocity + 0.5)")}) AS DOUBLE) AS cost,
    CAST(sum({money("COALESCE(c.volume, 0.0) * floor(o.velocity + 0.5)")}) AS DOUBLE) AS packed_volume
  FROM opp o LEFT JOIN catalog c ON c.type_id = o.type_id
  GROUP BY o.location_id
)
SELECT location_id, items, revenue + CAST(0 AS DOUBLE) AS revenue, cost + CAST(0 AS DOUBLE) AS cost,
  packed_volume + CAST(0 AS DOUBLE) AS packed_volume, revenue - cost + CAST(0 AS DOUBLE) AS profit,
  CASE WHEN cost = 0 THEN NULL ELSE CAST(floor((revenue - cost) / cost * 100.0 + 0.5) AS BIGINT) END
    AS roi_pct,
  CAST(floor(0.01 * cost + 350.0 * packed_volume + 0.5) AS BIGINT) AS freight,
  CAST(NULL AS BIGINT) AS rush_quote
FROM agg"""


BASKET_APPRAISAL_SQL = _basket_sql(False)
BASKET_APPRAISAL_SINGLE_QUANTITY_SQL = _basket_sql(True)

REFRESH_ITEM_CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM catalog"

REFRESH_SYSTEM_DIRECTORY_SQL = """
SELECT region_id, constellation_id, system_id, system_name, security, security_class
FROM solar_systems"""

CANDIDATE_HUB_SYSTEMS_SQL = """
SELECT system_id, system_name, region_name FROM solar_systems WHERE security >= 0.0"""

NAME_SEARCH_SQL = "WITH " + CATALOG_CTE + """
SELECT type_id, type_name FROM catalog WHERE regexp_matches(type_name, 'Ore|Alloy')"""

REGISTER_MARKETS_SQL = "WITH " + MARKETS_CTE + "\nSELECT * FROM markets"

MARKET_SEARCH_SQL = "WITH " + MARKETS_CTE + "," + REGION_SELLS_CTE + "," + ROUTE_CTE + """,
hub_name AS (
  SELECT system_name FROM solar_systems WHERE system_id = (SELECT system_id FROM hub_system)
)
SELECT * FROM markets
WHERE contains(lower(name), lower((SELECT system_name FROM hub_name)))"""

UNCATALOGUED_TYPES_SQL = """
SELECT 'market_orders' AS source, type_id, count(*) AS row_count FROM market_orders
WHERE type_id NOT IN (SELECT type_id FROM item_types) GROUP BY type_id
UNION ALL
SELECT 'character_orders', type_id, count(*) FROM character_orders
WHERE type_id NOT IN (SELECT type_id FROM item_types) GROUP BY type_id
UNION ALL
SELECT 'wallet_transactions', type_id, count(*) FROM wallet_transactions
WHERE type_id NOT IN (SELECT type_id FROM item_types) GROUP BY type_id"""

REBASE_MARKET_HISTORY_SQL = """
SELECT date, region_id, type_id, average, volume FROM market_history
WHERE date BETWEEN DATE '2026-08-04' AND DATE '2026-10-31'"""

UPDATE_MARKET_HISTORY_SQL = """
SELECT date, region_id, type_id, average, volume FROM market_history
WHERE date BETWEEN DATE '2026-08-05' AND DATE '2026-10-17'
  AND date BETWEEN DATE '2026-07-22' AND DATE '2026-10-18'
UNION ALL
SELECT date, region_id, type_id, average, volume FROM market_history
WHERE date BETWEEN DATE '2026-10-18' AND DATE '2026-11-01'"""

MARKET_VELOCITY_SQL = ("WITH " + velocity_ctes("2026-08-04", "2026-10-31", "2026-11-02")
                       + "\nSELECT * FROM velocity")

REGION_VELOCITY_LEADERS_SQL = ("WITH " + velocity_ctes("2026-08-04", "2026-10-31", "2026-11-02")
                               + """,
ranked AS (
  SELECT region_id, CAST(row_number() OVER (PARTITION BY region_id
           ORDER BY velocity DESC NULLS LAST, type_id) AS INTEGER) AS rank,
         type_id, velocity, sale_chance
  FROM velocity
)
SELECT * FROM ranked WHERE rank <= 10""")

HISTORY_FILE_AUDIT_SQL = """
WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(trim(http_last_modified),
                   '^[A-Za-z]{3}, \\d{2} [A-Za-z]{3} \\d{4} \\d{2}:\\d{2}:\\d{2} GMT$')
            THEN try_strptime(substr(trim(http_last_modified), 6, 20) || ' +0000',
                              '%d %b %Y %H:%M:%S %z') END AS lm
  FROM market_history
),
per AS (
  SELECT date, count(*) AS row_count, count(DISTINCT (region_id, type_id)) AS distinct_keys,
         count(DISTINCT http_last_modified) AS versions, max(lm) AS last_modified
  FROM parsed GROUP BY date
)
SELECT date, row_count, distinct_keys, row_count - distinct_keys AS repeated_rows, versions,
  last_modified,
  CAST((DATE '1970-01-01' + CAST(epoch_us(last_modified) // 86400000000 AS INTEGER)) - date
       AS INTEGER) AS lag_days
FROM per"""

HISTORY_MISSING_DAYS_SQL = """
WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM market_history),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT date FROM days WHERE date NOT IN (SELECT DISTINCT date FROM market_history)"""

STOCK_SNAPSHOT_SQL = ("WITH " + CATALOG_CTE + "," + BOOK_CTE + "," + REGION_SELLS_CTE + """,
requested AS (
  SELECT location_id FROM region_sells GROUP BY location_id
  ORDER BY count(*) DESC, location_id LIMIT 5
)
SELECT r.location_id, c.type_id, c.type_name, c.volume,
  CAST(COALESCE(s.stock_remaining, 0) AS BIGINT) AS stock_remaining,
  COALESCE(s.min_price, 0.0) AS min_price, s.expires,
  CAST(COALESCE(s.order_count, 0) AS BIGINT) AS order_count
FROM requested r CROSS JOIN catalog c
LEFT JOIN book_stock s ON s.location_id = r.location_id AND s.type_id = c.type_id""")

STALE_MARKETS_SQL = ("WITH " + MARKETS_CTE + "," + BOOK_CTE + """,
expiries AS (SELECT location_id, min(earliest_expiry) AS orders_expiry FROM book_stock GROUP BY 1)
SELECT m.location_id, e.orders_expiry,
  e.orders_expiry IS NULL
    OR epoch_us(e.orders_expiry) // 1000000 <= epoch_us(TIMESTAMPTZ '2026-11-02 12:00:00+00') // 1000000
    AS orders_due,
  TIMESTAMPTZ '2026-11-02 12:00:00+00' AS history_expiry,
  TRUE AS history_due
FROM markets m LEFT JOIN expiries e ON e.location_id = m.location_id""")

DEDUPE_ORDER_BOOK_SQL = """
WITH b AS (
  SELECT *, CASE WHEN region_id IS NULL THEN 'own' ELSE 'region' END AS book FROM market_orders
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, book
             ORDER BY page, volume_remain, price, location_id, expires NULLS FIRST, issued NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY order_id, book) AS copies
  FROM b
)
SELECT order_id, book, type_id, region_id, system_id, location_id, is_buy_order, price,
  volume_remain, volume_total, min_volume, duration, issued, range, expires, page, copies
FROM r WHERE rn = 1"""

ORDER_BOOK_AUDIT_SQL = """
WITH b AS (
  SELECT *, CASE WHEN region_id IS NULL THEN 'own' ELSE 'region' END AS book,
         CASE WHEN region_id IS NULL THEN location_id ELSE region_id END AS book_id
  FROM market_orders
)
SELECT book, book_id, page, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
  count(*) - count(DISTINCT order_id) AS repeated_rows,
  count(*) - count(expires) AS missing_expiry, min(expires) AS page_expires
FROM b GROUP BY book, book_id, page"""

LOCATION_STATS_CTE = REGION_SELLS_CTE + """,
loc AS (
  SELECT region_id, location_id, count(*) AS order_count,
         CAST(sum(""" + money("price * volume_remain") + """) AS DOUBLE) AS sell_order_value,
         count(DISTINCT type_id) AS unique_items
  FROM region_sells GROUP BY region_id, location_id
)"""

REGIONAL_HUBS_CTE = LOCATION_STATS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY order_count DESC, location_id) AS rn,
         sum(order_count) OVER (PARTITION BY region_id) AS regional_order_count
  FROM loc
),
hubs AS (SELECT * FROM ranked WHERE rn = 1),
hub_systems AS (
  SELECT region_id, location_id, system_id AS hub_system_id FROM (
    SELECT s.region_id, s.location_id, s.system_id,
           row_number() OVER (PARTITION BY s.region_id, s.location_id
                              ORDER BY count(*) DESC, s.system_id) AS rn
    FROM region_sells s JOIN hubs h ON h.region_id = s.region_id AND h.location_id = s.location_id
    GROUP BY s.region_id, s.location_id, s.system_id) WHERE rn = 1
),
names AS (
  SELECT location_id, arg_max_null(name, is_station) AS location_name FROM locations GROUP BY 1
),
region_names AS (SELECT region_id, min(region_name) AS region_name FROM solar_systems GROUP BY 1),
regional_hubs AS (
  SELECT h.region_id, rn2.region_name, h.location_id, n.location_name, hs.hub_system_id,
    h.unique_items, CAST(h.regional_order_count AS BIGINT) AS regional_order_count,
    h.order_count AS hub_total_orders, h.sell_order_value AS hub_market_value,
    """ + ROUND2.replace("100", "10").format(x="h.order_count / h.regional_order_count * 100.0") + """
      AS hub_regional_order_ratio
  FROM hubs h
  JOIN hub_systems hs ON hs.region_id = h.region_id AND hs.location_id = h.location_id
  JOIN names n ON n.location_id = h.location_id
  LEFT JOIN region_names rn2 ON rn2.region_id = h.region_id
  ORDER BY hub_total_orders DESC, h.region_id LIMIT 10
)"""

REGIONAL_HUBS_SQL = "WITH " + REGIONAL_HUBS_CTE + "\nSELECT * FROM regional_hubs"


def _top_locations_sql(by: str) -> str:
    metric, total = (("order_count", "region_total") if by == "count"
                     else ("sell_order_value", "region_total_value"))
    total_expr = ("CAST(sum(order_count) OVER (PARTITION BY region_id) AS BIGINT)" if by == "count"
                  else f"CAST(sum({money('sell_order_value')}) OVER (PARTITION BY region_id) AS DOUBLE)")
    return "WITH " + LOCATION_STATS_CTE + f""",
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY {metric} DESC, location_id) AS rk
    FROM loc) WHERE rk <= 3
)
SELECT region_id, location_id, order_count, sell_order_value, {total_expr} AS {total}
FROM kept
ORDER BY {total} DESC, {metric} DESC, region_id, location_id LIMIT 30"""


TOP_LOCATIONS_SQL = _top_locations_sql("count")
TOP_LOCATIONS_BY_VALUE_SQL = _top_locations_sql("value")

CHEAPEST_HUB_BY_TYPE_SQL = "WITH " + REGIONAL_HUBS_CTE + """,
per AS (
  SELECT s.type_id, s.location_id, min(s.price) AS p FROM region_sells s
  WHERE s.location_id IN (SELECT location_id FROM regional_hubs) GROUP BY 1, 2
)
SELECT type_id, arg_min(location_id, (p, location_id)) AS location_id, min(p) AS min_price,
       count(*) AS hubs_listing
FROM per GROUP BY type_id"""

LINKED_WALLETS_SQL = """
SELECT COALESCE(c.link_token, CAST(c.character_id AS VARCHAR)) AS portfolio_id, c.character_id,
       c.character_name, w.balance
FROM characters c LEFT JOIN wallets w ON w.character_id = c.character_id"""

REALIZED_PNL_SQL = "WITH " + DEFAULT_PNL + "\nSELECT * FROM pnl"
REALIZED_PNL_MONTH_TO_DATE_SQL = ("WITH " + pnl_ctes("2026-10-01", "2026-10-31", "2026-10-31")
                                  + "\nSELECT * FROM pnl")
REALIZED_PNL_PLAIN_SPAN_SQL = ("WITH " + pnl_ctes("2026-10-01", "2026-10-31", "2026-10-31", True)
                               + "\nSELECT * FROM pnl")

ORDER_EXPOSURE_SQL = ("WITH " + DEFAULT_PNL + "," + OWN_ORDERS_CTE + "," + EXPOSURE_CTE
                      + "\nSELECT * FROM exposure")
ORDER_EXPOSURE_SELL_ONLY_SQL = ("WITH " + DEFAULT_PNL + "," + OWN_ORDERS_CTE + ","
                                + EXPOSURE_CTE.replace(
                                    "WHERE market_name IS NOT NULL",
                                    "WHERE market_name IS NOT NULL AND NOT COALESCE(is_buy_order, FALSE)")
                                + "\nSELECT * FROM exposure")

OPEN_POSITIONS_SQL = "WITH " + POSITIONS_CTE + "\nSELECT * FROM positions"

PORTFOLIO_KPIS_SQL = "WITH " + POSITIONS_CTE + """,
r AS (
  SELECT portfolio_id,
    CAST(sum(CASE WHEN buy_quantity > 0 THEN """ + money("realized_profit") + """ END) AS DOUBLE) AS orp,
    CAST(sum(CASE WHEN buy_quantity = 0 THEN """ + money("sell_total_value") + """ END) AS DOUBLE) AS lrr,
    CAST(sum(""" + money("sell_total_value") + """) AS DOUBLE) AS trr
  FROM pnl GROUP BY portfolio_id
),
u AS (
  SELECT portfolio_id,
    CAST(sum(CASE WHEN buy_avg_price > 0 THEN """ + money("unrealized_profit") + """ END) AS DOUBLE) AS oup,
    CAST(sum(CASE WHEN buy_avg_price = 0 THEN """ + money("remaining_order_value") + """ END) AS DOUBLE) AS lur,
    CAST(sum(""" + money("remaining_order_value") + """) AS DOUBLE) AS tur
  FROM positions GROUP BY portfolio_id
),
j AS (
  SELECT COALESCE(r.portfolio_id, u.portfolio_id) AS portfolio_id,
    COALESCE(orp, 0.0) AS orp, COALESCE(lrr, 0.0) AS lrr, COALESCE(trr, 0.0) AS trr,
    COALESCE(oup, 0.0) AS oup, COALESCE(lur, 0.0) AS lur, COALESCE(tur, 0.0) AS tur
  FROM r FULL JOIN u ON u.portfolio_id = r.portfolio_id
)
SELECT portfolio_id, orp AS ontime_realized_profit, lrr AS late_realized_revenue,
  trr AS total_realized_revenue, trr - lrr + CAST(0 AS DOUBLE) AS ontime_realized_revenue,
  CASE WHEN trr - lrr > 0 THEN orp / (trr - lrr) ELSE 0.0 END AS ontime_realized_roi,
  oup AS ontime_unrealized_profit, lur AS late_unrealized_revenue, tur AS total_unrealized_revenue
FROM j"""

EXPOSURE_RECONCILIATION_SQL = "WITH " + POSITIONS_CTE + "," + EXPOSURE_CTE + """,
p AS (SELECT portfolio_id, CAST(sum(""" + money("remaining_order_value") + """) AS DOUBLE) AS pt
      FROM positions GROUP BY 1),
e AS (SELECT portfolio_id, CAST(sum(""" + money("unrealized_revenue") + """) AS DOUBLE) AS et
      FROM exposure GROUP BY 1)
SELECT COALESCE(p.portfolio_id, e.portfolio_id) AS portfolio_id, COALESCE(pt, 0.0) AS positions_total,
  COALESCE(et, 0.0) AS exposure_total,
  """ + round2("COALESCE(pt, 0.0)") + " = " + round2("COALESCE(et, 0.0)") + """ AS agree
FROM p FULL JOIN e ON e.portfolio_id = p.portfolio_id"""

POSITIONS_PREVIEW_SQL = "WITH " + POSITIONS_CTE + """
SELECT * FROM (
  SELECT portfolio_id, CAST(row_number() OVER (PARTITION BY portfolio_id
           ORDER BY current_roi ASC NULLS LAST, type_id) AS INTEGER) AS rank,
         type_id, type_name, buy_avg_price, current_roi, unrealized_profit
  FROM positions WHERE buy_avg_price > 0) WHERE rank <= 5"""

INVENTORY_PNL_SQL = "WITH " + INVENTORY_CTE + "\nSELECT * FROM inventory"

INVENTORY_TOTALS_SQL = "WITH " + INVENTORY_CTE + """
SELECT portfolio_id, CAST(sum(""" + money("rp") + """) AS DOUBLE) AS total_rp,
       CAST(sum(""" + money("up") + """) AS DOUBLE) AS total_up
FROM inventory GROUP BY portfolio_id"""

INVENTORY_EXPOSURE_SQL = "WITH " + CATALOG_CTE + "," + MARKETS_CTE + """,
portfolios AS (
  SELECT character_id, COALESCE(link_token, CAST(character_id AS VARCHAR)) AS portfolio_id
  FROM characters
)
SELECT p.portfolio_id, m.name AS market_name,
  count(CASE WHEN o.type_id IN (SELECT type_id FROM catalog) THEN 1 END) AS order_count,
  CAST(sum(""" + money("o.price * o.volume_remain") + """) AS DOUBLE) AS unrealized_revenue
FROM character_orders o JOIN portfolios p ON p.character_id = o.character_id
JOIN markets m ON m.location_id = o.location_id
WHERE m.name IS NOT NULL
GROUP BY p.portfolio_id, m.name"""

REPORT_PAGE_SQL = "WITH " + DEFAULT_PNL + """,
matched AS (
  SELECT * FROM pnl
  WHERE contains(lower(portfolio_id), 'alloy') OR contains(lower(CAST(type_id AS VARCHAR)), 'alloy')
     OR contains(lower(COALESCE(type_name, '')), 'alloy')
     OR contains(CAST(shelf_life AS VARCHAR), 'alloy') OR contains(CAST(buy_freq AS VARCHAR), 'alloy')
     OR contains(CAST(sell_freq AS VARCHAR), 'alloy')
     OR contains(CAST(buy_quantity AS VARCHAR), 'alloy')
     OR contains(CAST(sell_quantity AS VARCHAR), 'alloy')
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY realized_ppd DESC NULLS LAST, portfolio_id, type_id)
              AS INTEGER) AS position, *
  FROM matched
)
SELECT * FROM ranked WHERE position BETWEEN 1 AND 50"""

EXPORT_REPORT_RECORDS_SQL = REALIZED_PNL_SQL

ENRICHED_KILLS_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM events"

ACTIVITY_SPAN_SQL = "WITH " + EVENTS_CTE + """
SELECT system_id, count(*) AS event_count, min(killmail_time) AS first_time,
       max(killmail_time) AS last_time
FROM events GROUP BY system_id"""

ACTIVITY_BY_HOUR_SQL = "WITH " + EVENTS_CTE + f"""
SELECT system_id, {hour_of('killmail_time')} AS hour, count(*) AS event_count
FROM events GROUP BY 1, 2"""

ACTIVITY_BY_WEEKDAY_SQL = "WITH " + EVENTS_CTE + f"""
SELECT system_id, {weekday_of('killmail_time')} AS weekday, count(*) AS event_count
FROM events GROUP BY 1, 2"""

ACTIVITY_BY_WEEKDAY_HOUR_SQL = "WITH " + EVENTS_CTE + f"""
SELECT system_id, {weekday_of('killmail_time')} AS weekday, {hour_of('killmail_time')} AS hour,
       count(*) AS event_count
FROM events GROUP BY 1, 2, 3"""

HOURLY_COUNTS_SQL = "WITH " + SERIES_CTE + "\nSELECT * FROM counts"
HOURLY_SERIES_SQL = "WITH " + SERIES_CTE + "\nSELECT * FROM series"

QUIET_BY_HOUR_SQL = "WITH " + SERIES_CTE + f"""
SELECT system_id, {hour_of('hour_start')} AS hour, count(*) AS empty_hours
FROM series WHERE event_count = 0 GROUP BY 1, 2"""

QUIET_BY_WEEKDAY_SQL = "WITH " + SERIES_CTE + f"""
SELECT system_id, {weekday_of('hour_start')} AS weekday, count(*) AS empty_hours
FROM series WHERE event_count = 0 GROUP BY 1, 2"""

MATCHING_HOURS_SQL = "WITH " + SERIES_CTE + "\nSELECT * FROM series WHERE event_count = 1"

MATCHING_HOURS_EMPTY_AT_NINE_SQL = "WITH " + SERIES_CTE + f"""
SELECT * FROM series WHERE event_count = 0 AND {hour_of('hour_start')} = 9"""

MISSING_KILL_DETAILS_SQL = "WITH " + EVENTS_CTE + """,
indexed AS (SELECT DISTINCT system_id, killmail_id FROM kill_index)
SELECT i.system_id, count(*) AS indexed, count(e.killmail_id) AS detailed,
       count(*) - count(e.killmail_id) AS missing
FROM indexed i LEFT JOIN events e ON e.killmail_id = i.killmail_id
GROUP BY i.system_id"""

ACTIVITY_BY_REGION_HOUR_SQL = "WITH " + EVENTS_CTE + f"""
SELECT s.region_id, {hour_of('e.killmail_time')} AS hour, count(*) AS event_count,
       count(DISTINCT e.system_id) AS systems_active
FROM events e JOIN solar_systems s ON s.system_id = e.system_id
GROUP BY 1, 2"""

MARKET_SYSTEM_QUIET_HOURS_SQL = "WITH " + MARKETS_CTE + "," + SERIES_CTE + f""",
quiet AS (
  SELECT system_id, {hour_of('hour_start')} AS hour, count(*) AS empty_hours
  FROM series WHERE event_count = 0 GROUP BY 1, 2
)
SELECT m.location_id, q.hour, q.empty_hours
FROM markets m JOIN quiet q ON q.system_id = m.system_id"""

STREAM_MARKET_HISTORY_SQL = """
SELECT date, region_id, type_id, average, volume FROM market_history
WHERE date BETWEEN DATE '2026-08-05' AND DATE '2026-11-01'"""

STREAM_ORDER_SNAPSHOTS_SQL = "WITH " + BOOK_CTE + """
SELECT location_id, type_id, stock_remaining, min_price, expires, order_count FROM book_stock"""

STREAM_ACTIVITY_BY_HOUR_SQL = ACTIVITY_BY_HOUR_SQL

INGEST_WALLET_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM wallet_transactions"


def _page_sql(report: str, integers: list[str], texts: list[str], sort: str, size: int) -> str:
    """The first page of the rows of `report` with 'ore' in a text or in an integer's digits."""
    found = " OR ".join([*[f"contains(CAST({c} AS VARCHAR), 'ore')" for c in integers], *[f"contains(lower({c}), 'ore')" for c in texts]])
    return f"""WITH report AS ({report}),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY {sort}) AS INTEGER) AS position, * FROM report WHERE {found})
SELECT * FROM ranked WHERE position <= {size}"""


OPEN_POSITIONS_PAGE_SQL = _page_sql(OPEN_POSITIONS_SQL, ["type_id", "volume_remain", "shelf_life"], ["portfolio_id", "type_name"],
                                    "current_roi NULLS LAST, portfolio_id, type_id", 50)
IMPORT_OPPORTUNITIES_PAGE_SQL = _page_sql(IMPORT_OPPORTUNITIES_SQL, ["type_id", "records", "stock_remaining", "order_count"], ["type_name"],
                                          "ppd DESC NULLS LAST, type_id", 20)


def _velocity_history_sql(last: dt.date, days: int) -> str:
    parts = [(last - dt.timedelta(days=i + 90), last - dt.timedelta(days=i + 2), last - dt.timedelta(days=i)) for i in range(days)]
    return "\nUNION ALL\n".join(f"SELECT DATE '{today}' AS day, * FROM (WITH {velocity_ctes(str(a), str(b), str(today))} SELECT * FROM velocity)"
                                for a, b, today in parts)


VELOCITY_HISTORY_SQL = _velocity_history_sql(dt.date(2026, 11, 2), 10)

KILLS_TO_REFETCH_SQL = """
WITH first AS (
  SELECT killmail_id, system_id, zkb.hash AS hash FROM kill_index
  QUALIFY row_number() OVER (PARTITION BY killmail_id ORDER BY page, system_id, zkb.hash NULLS FIRST) = 1
)
SELECT killmail_id, system_id, hash,
  CASE WHEN killmail_id IN (SELECT killmail_id FROM kill_details) THEN 'hash differs' ELSE 'no detail' END AS reason
FROM first WHERE killmail_id NOT IN (
  SELECT i.killmail_id FROM kill_index i JOIN kill_details d ON i.killmail_id = d.killmail_id AND i.zkb.hash = d.hash)"""

FETCHES_CTE = """
ok AS (
  SELECT kind, resource_id, fetch_id, page, max(response_id) AS response_id FROM landed_responses
  WHERE status = 200 AND kind IN ('region_orders', 'structure_orders') GROUP BY ALL
),
announced AS (
  SELECT kind, resource_id, fetch_id, greatest(coalesce(min(pages), 1), 1) AS n FROM landed_responses
  WHERE status = 200 AND page = 1 GROUP BY ALL
),
answers AS (
  SELECT ok.*, n, count(*) OVER (PARTITION BY kind, resource_id, fetch_id) AS landed
  FROM ok JOIN announced USING (kind, resource_id, fetch_id) WHERE page BETWEEN 1 AND n
),
fetched AS (
  SELECT kind, resource_id, o.order_id, fetch_id, type_id, location_id, is_buy_order, price, volume_remain
  FROM answers JOIN landed_orders o USING (response_id) WHERE landed = n
  QUALIFY row_number() OVER (PARTITION BY kind, resource_id, fetch_id, o.order_id ORDER BY page) = 1
)"""

CURRENT_ORDER_BOOKS_SQL = "WITH " + FETCHES_CTE + """
SELECT f.* FROM fetched f WHERE fetch_id = (
  SELECT max(fetch_id) FROM answers a WHERE landed = n AND a.kind = f.kind AND a.resource_id = f.resource_id)"""

PLAYER_MARKET_SALES_SQL = "WITH " + FETCHES_CTE + """,
times AS (
  SELECT resource_id, fetch_id, min(fetched_at) AS begun FROM landed_responses
  WHERE kind = 'structure_orders' AND (resource_id, fetch_id) IN (
    SELECT (resource_id, fetch_id) FROM answers WHERE landed = n AND kind = 'structure_orders')
  GROUP BY ALL
),
pairs AS (
  SELECT *, lead(fetch_id) OVER (PARTITION BY resource_id ORDER BY fetch_id) AS later,
         (epoch_us(last_value(begun) OVER w) - epoch_us(first_value(begun) OVER w)) / 86400e6 AS days
  FROM times WINDOW w AS (PARTITION BY resource_id ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
sums AS (
  SELECT a.resource_id AS location_id, a.type_id, any_value(days) AS days,
    CAST(sum(CASE WHEN b.order_id IS NULL THEN 0 ELSE greatest(a.volume_remain - b.volume_remain, 0) END) AS BIGINT) AS units_sold,
    CAST(sum(CASE WHEN b.order_id IS NULL THEN 0 ELSE greatest(a.volume_remain - b.volume_remain, 0) END * a.price) AS DOUBLE) AS sold_value,
    CAST(sum(CASE WHEN b.order_id IS NULL THEN a.volume_remain ELSE 0 END) AS BIGINT) AS units_ended
  FROM fetched a JOIN pairs p ON a.kind = 'structure_orders' AND a.resource_id = p.resource_id AND a.fetch_id = p.fetch_id
  LEFT JOIN fetched b ON b.kind = a.kind AND b.resource_id = a.resource_id AND b.fetch_id = p.later AND b.order_id = a.order_id
  WHERE NOT a.is_buy_order AND p.later IS NOT NULL
  GROUP BY ALL
)
SELECT location_id, type_id, units_sold, sold_value, units_ended, days,
  CASE WHEN days > 0 THEN units_sold / days END AS velocity FROM sums"""

LANDED_RESPONSE_AUDIT_SQL = """
WITH tried AS (
  SELECT kind, resource_id, fetch_id, page, bool_or(coalesce(status = 200, false)) AS landed,
    list(status ORDER BY response_id DESC)[1] AS last
  FROM landed_responses GROUP BY ALL
),
announced AS (
  SELECT kind, resource_id, fetch_id, min(pages) AS n FROM landed_responses WHERE status = 200 AND page = 1 GROUP BY ALL
),
untried AS (
  SELECT kind, sum(n - 1 - (SELECT count(*) FROM tried t WHERE t.kind = a.kind AND t.resource_id = a.resource_id
                            AND t.fetch_id = a.fetch_id AND t.page BETWEEN 2 AND a.n)) AS pages
  FROM announced a WHERE n > 1 GROUP BY kind
)
SELECT kind, count(*) FILTER (landed) AS fetched, count(*) FILTER (NOT landed AND last IS NOT NULL) AS failed,
  CAST(count(*) FILTER (NOT landed AND last IS NULL) + coalesce(any_value(untried.pages), 0) AS BIGINT) AS missing
FROM tried LEFT JOIN untried USING (kind) GROUP BY kind"""


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result with default parameters."""
    return {
        "import_opportunities": IMPORT_OPPORTUNITIES_SQL,
        "import_opportunities_station_hub": IMPORT_OPPORTUNITIES_STATION_HUB_SQL,
        "opportunities_all_markets": OPPORTUNITIES_ALL_MARKETS_SQL,
        "shopping_list": SHOPPING_LIST_SQL,
        "basket_appraisal": BASKET_APPRAISAL_SQL,
        "basket_appraisal_single_quantity": BASKET_APPRAISAL_SINGLE_QUANTITY_SQL,
        "register_markets": REGISTER_MARKETS_SQL,
        "market_search": MARKET_SEARCH_SQL,
        "stock_snapshot": STOCK_SNAPSHOT_SQL,
        "stale_markets": STALE_MARKETS_SQL,
        "dedupe_order_book": DEDUPE_ORDER_BOOK_SQL,
        "order_book_audit": ORDER_BOOK_AUDIT_SQL,
        "refresh_item_catalog": REFRESH_ITEM_CATALOG_SQL,
        "refresh_system_directory": REFRESH_SYSTEM_DIRECTORY_SQL,
        "candidate_hub_systems": CANDIDATE_HUB_SYSTEMS_SQL,
        "name_search": NAME_SEARCH_SQL,
        "uncatalogued_types": UNCATALOGUED_TYPES_SQL,
        "rebase_market_history": REBASE_MARKET_HISTORY_SQL,
        "update_market_history": UPDATE_MARKET_HISTORY_SQL,
        "market_velocity": MARKET_VELOCITY_SQL,
        "region_velocity_leaders": REGION_VELOCITY_LEADERS_SQL,
        "history_file_audit": HISTORY_FILE_AUDIT_SQL,
        "history_missing_days": HISTORY_MISSING_DAYS_SQL,
        "regional_hubs": REGIONAL_HUBS_SQL,
        "top_locations": TOP_LOCATIONS_SQL,
        "top_locations_by_value": TOP_LOCATIONS_BY_VALUE_SQL,
        "cheapest_hub_by_type": CHEAPEST_HUB_BY_TYPE_SQL,
        "linked_wallets": LINKED_WALLETS_SQL,
        "realized_pnl": REALIZED_PNL_SQL,
        "realized_pnl_month_to_date": REALIZED_PNL_MONTH_TO_DATE_SQL,
        "realized_pnl_plain_span": REALIZED_PNL_PLAIN_SPAN_SQL,
        "order_exposure": ORDER_EXPOSURE_SQL,
        "order_exposure_sell_only": ORDER_EXPOSURE_SELL_ONLY_SQL,
        "open_positions": OPEN_POSITIONS_SQL,
        "portfolio_kpis": PORTFOLIO_KPIS_SQL,
        "exposure_reconciliation": EXPOSURE_RECONCILIATION_SQL,
        "positions_preview": POSITIONS_PREVIEW_SQL,
        "inventory_pnl": INVENTORY_PNL_SQL,
        "inventory_totals": INVENTORY_TOTALS_SQL,
        "inventory_exposure": INVENTORY_EXPOSURE_SQL,
        "enriched_kills": ENRICHED_KILLS_SQL,
        "activity_span": ACTIVITY_SPAN_SQL,
        "activity_by_hour": ACTIVITY_BY_HOUR_SQL,
        "activity_by_weekday": ACTIVITY_BY_WEEKDAY_SQL,
        "activity_by_weekday_hour": ACTIVITY_BY_WEEKDAY_HOUR_SQL,
        "hourly_counts": HOURLY_COUNTS_SQL,
        "hourly_series": HOURLY_SERIES_SQL,
        "quiet_by_hour": QUIET_BY_HOUR_SQL,
        "quiet_by_weekday": QUIET_BY_WEEKDAY_SQL,
        "matching_hours": MATCHING_HOURS_SQL,
        "matching_hours_empty_at_nine": MATCHING_HOURS_EMPTY_AT_NINE_SQL,
        "missing_kill_details": MISSING_KILL_DETAILS_SQL,
        "activity_by_region_hour": ACTIVITY_BY_REGION_HOUR_SQL,
        "market_system_quiet_hours": MARKET_SYSTEM_QUIET_HOURS_SQL,
        "stream_market_history": STREAM_MARKET_HISTORY_SQL,
        "stream_order_snapshots": STREAM_ORDER_SNAPSHOTS_SQL,
        "stream_activity_by_hour": STREAM_ACTIVITY_BY_HOUR_SQL,
        "ingest_wallet_transactions": INGEST_WALLET_TRANSACTIONS_SQL,
        "velocity_history": VELOCITY_HISTORY_SQL,
        "kills_to_refetch": KILLS_TO_REFETCH_SQL,
        "current_order_books": CURRENT_ORDER_BOOKS_SQL,
        "landed_response_audit": LANDED_RESPONSE_AUDIT_SQL,
        "player_market_sales": PLAYER_MARKET_SALES_SQL,
    }
