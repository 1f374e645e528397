-- uses: orders_in_state, orders_compound_filter, catalog_total_price
-- uses: shipping_mode_reach, price_stats_by_group, state_order_span
-- uses: cities_by_order_band, shipping_share_by_state, shipping_share_large_states
-- uses: shipping_share_with_totals, returns_with_customer, forecast_ranking
-- uses: forecast_ranking_by_year, order_geo_context, customer_loyalty_tiers
-- uses: order_frequency_histogram
SELECT 'orders_in_state' AS report_name, count(*) AS row_count FROM orders_in_state
UNION ALL SELECT 'orders_compound_filter', count(*) FROM orders_compound_filter
UNION ALL SELECT 'catalog_total_price', count(*) FROM catalog_total_price
UNION ALL SELECT 'shipping_mode_reach', count(*) FROM shipping_mode_reach
UNION ALL SELECT 'price_stats_by_group', count(*) FROM price_stats_by_group
UNION ALL SELECT 'state_order_span', count(*) FROM state_order_span
UNION ALL SELECT 'cities_by_order_band', count(*) FROM cities_by_order_band
UNION ALL SELECT 'shipping_share_by_state', count(*) FROM shipping_share_by_state
UNION ALL SELECT 'shipping_share_large_states', count(*) FROM shipping_share_large_states
UNION ALL SELECT 'shipping_share_with_totals', count(*) FROM shipping_share_with_totals
UNION ALL SELECT 'returns_with_customer', count(*) FROM returns_with_customer
UNION ALL SELECT 'forecast_ranking', count(*) FROM forecast_ranking
UNION ALL SELECT 'forecast_ranking_by_year', count(*) FROM forecast_ranking_by_year
UNION ALL SELECT 'order_geo_context', count(*) FROM order_geo_context
UNION ALL SELECT 'customer_loyalty_tiers', count(*) FROM customer_loyalty_tiers
UNION ALL SELECT 'order_frequency_histogram', count(*) FROM order_frequency_histogram
