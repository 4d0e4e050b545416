"""Every job of the library by name: the function of (spark, root) that runs it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans import activity, catalog, fetches, history, hubs, market, portfolio, streams, trading

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
        "import_opportunities": market.import_opportunities,
        "import_opportunities_station_hub": market.import_opportunities_station_hub,
        "opportunities_all_markets": market.opportunities_all_markets,
        "shopping_list": market.shopping_list,
        "basket_appraisal": market.basket_appraisal,
        "basket_appraisal_single_quantity": market.basket_appraisal_single_quantity,
        "import_analysis": market.import_analysis,
        "register_markets": market.register_markets,
        "market_search": market.market_search,
        "stock_snapshot": market.stock_snapshot,
        "stale_markets": market.stale_markets,
        "dedupe_order_book": market.dedupe_order_book,
        "order_book_audit": market.order_book_audit,
        "refresh_item_catalog": catalog.refresh_item_catalog,
        "refresh_system_directory": catalog.refresh_system_directory,
        "candidate_hub_systems": catalog.candidate_hub_systems,
        "name_search": catalog.name_search,
        "uncatalogued_types": catalog.uncatalogued_types,
        "rebase_market_history": history.rebase_market_history,
        "update_market_history": history.update_market_history,
        "market_velocity": history.market_velocity,
        "region_velocity_leaders": history.region_velocity_leaders,
        "history_file_audit": history.history_file_audit,
        "history_missing_days": history.history_missing_days,
        "startup_refresh": history.startup_refresh,
        "regional_hubs": hubs.regional_hubs,
        "top_locations": hubs.top_locations,
        "top_locations_by_value": hubs.top_locations_by_value,
        "approx_hub_unique_items": hubs.approx_hub_unique_items,
        "approx_region_type_counts": hubs.approx_region_type_counts,
        "cheapest_hub_by_type": hubs.cheapest_hub_by_type,
        "linked_wallets": portfolio.linked_wallets,
        "realized_pnl": portfolio.realized_pnl,
        "realized_pnl_month_to_date": portfolio.realized_pnl_month_to_date,
        "realized_pnl_plain_span": portfolio.realized_pnl_plain_span,
        "order_exposure": portfolio.order_exposure,
        "order_exposure_sell_only": portfolio.order_exposure_sell_only,
        "open_positions": portfolio.open_positions,
        "portfolio_kpis": portfolio.portfolio_kpis,
        "exposure_reconciliation": portfolio.exposure_reconciliation,
        "positions_preview": portfolio.positions_preview,
        "inventory_pnl": portfolio.inventory_pnl,
        "inventory_totals": portfolio.inventory_totals,
        "inventory_exposure": portfolio.inventory_exposure,
        "portfolio_dashboard": portfolio.portfolio_dashboard,
        "enriched_kills": activity.enriched_kills,
        "activity_span": activity.activity_span,
        "activity_by_hour": activity.activity_by_hour,
        "activity_by_weekday": activity.activity_by_weekday,
        "activity_by_weekday_hour": activity.activity_by_weekday_hour,
        "hourly_counts": activity.hourly_counts,
        "hourly_series": activity.hourly_series,
        "quiet_by_hour": activity.quiet_by_hour,
        "quiet_by_weekday": activity.quiet_by_weekday,
        "matching_hours": activity.matching_hours,
        "matching_hours_empty_at_nine": activity.matching_hours_empty_at_nine,
        "missing_kill_details": activity.missing_kill_details,
        "activity_by_region_hour": activity.activity_by_region_hour,
        "market_system_quiet_hours": activity.market_system_quiet_hours,
        "stream_market_history": streams.stream_market_history,
        "stream_order_snapshots": streams.stream_order_snapshots,
        "stream_hourly_kills": streams.stream_hourly_kills,
        "stream_activity_by_hour": streams.stream_activity_by_hour,
        "ingest_wallet_transactions": streams.ingest_wallet_transactions,
        "velocity_history": history.velocity_history,
        "items_traded_by_period": history.items_traded_by_period,
        "kills_to_refetch": streams.kills_to_refetch,
        "current_order_books": fetches.current_order_books,
        "landed_response_audit": fetches.landed_response_audit,
        "player_market_sales": fetches.player_market_sales,
        "trade_lots": trading.trade_lots,
        "haul_profits": trading.haul_profits,
        "hub_arbitrage": trading.hub_arbitrage,
        "undercut_orders": trading.undercut_orders,
        "import_best_hub": trading.import_best_hub,
        "import_opportunities_many_routes": trading.import_opportunities_many_routes,
        "basket_appraisal_with_quotes": trading.basket_appraisal_with_quotes,
        "price_forecast": trading.price_forecast,
}
