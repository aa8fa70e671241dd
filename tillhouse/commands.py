"""Registry mapping CLI command names to job functions."""

from tillhouse.feeds import (
    cars,
    daily_deltas,
    events,
    payments,
    people,
    person_archives,
    person_json,
    price_bars,
    quality,
    signups,
    snapshots,
    staff,
    stocks,
)
from tillhouse.feeds.products import ingest_products
from tillhouse.operators import folds, user_rules
from tillhouse.plans import reports, workflow
from tillhouse.pos import analysis, codes, extracts, hub, insights, partners
from tillhouse.shop import auctions, best_purchases, bid_replay, orders, products
from tillhouse.sinks import deliveries, sharded_table
from tillhouse.sources.input_formats import read_input_format
from tillhouse.sources.sequence_files import read_sequence_files
from tillhouse.streaming import (
    departments,
    hashtags,
    ledger,
    monitoring,
    peak_load,
    routing,
    salaries,
    visits,
    web_traffic,
    word_counts,
)
from tillhouse.streaming import staff as staff_stream
from tillhouse.text import words
from tillhouse.transfer import catalog, databases, files

COMMANDS = {
    # Point of sale
    "load-hub": hub.load_hub,
    "reload-hub-days": hub.reload_days,
    "take-back-hub-load": hub.take_back_load,
    "hub-load-report": hub.load_report,
    "read-hub": hub.read_stored_hub,
    "merge-hub": hub.merge_load,
    "export-audit": hub.export_audit,
    "code-dictionary": codes.code_dictionary,
    "extract-sales": extracts.extract_sales,
    "extract-service-times": extracts.extract_service_times,
    "extract-product-mix": extracts.extract_product_mix,
    "extract-chain": extracts.run_extract_chain,
    "owner-extract-chain": extracts.run_owner_chain,
    "job-details": workflow.job_details,
    "export-for-partners": partners.export_for_partners,
    "offer-datamart": analysis.offer_datamart,
    "segment-sales": analysis.segment_sales,
    "tender-mix": analysis.tender_mix,
    "uncoded-descriptions": analysis.uncoded_descriptions,
    "top-items": analysis.top_items_per_restaurant,
    "estimate-orders": analysis.approx_distinct_orders,
    "service-durations": analysis.duration_breakdown,
    "reconcile-orders": insights.order_reconciliation,
    "offer-performance": insights.offer_performance,
    "service-time-percentiles": insights.service_time_percentiles,
    "item-affinity": insights.item_affinity,
    # Web shop
    "order-items": orders.order_item_join,
    "order-totals": orders.order_totals,
    "average-order-revenue": orders.average_order_revenue,
    "largest-order": orders.largest_order,
    "orders-by-status": orders.orders_by_status,
    "order-selections": orders.order_selections,
    "revenue-per-day": orders.revenue_per_day,
    "cancelled-orders": orders.cancelled_large_orders,
    "top-customers": orders.top_customer_per_day,
    "top-spenders": orders.top_spender_per_day,
    "unbeaten-purchases": best_purchases.unbeaten_purchases,
    "revenue-leaders": orders.category_revenue_leaders,
    "sort-products": products.products_sorted_by_price,
    "product-top-lists": products.product_top_lists,
    "rank-products": products.category_price_ranking,
    "category-top-products": products.category_top_products,
    "category-price-lists": products.category_price_lists,
    "category-price-list-pieces": products.category_price_list_pieces,
    "bid-counts": auctions.auction_bid_counts,
    "auction-summary": auctions.auction_summary,
    "list-bids": auctions.bid_listing,
    "distinct-bids": auctions.distinct_bids,
    "replay-auctions": bid_replay.replay_auctions,
    # File feeds
    "cars-by-origin": cars.cars_by_origin,
    "make-weights": cars.make_weights,
    "age-sums": people.age_sums,
    "teenagers": people.teenagers,
    "age-histogram": people.age_histogram,
    "upsert-snapshot": snapshots.upsert_snapshot,
    "apply-daily-deltas": daily_deltas.apply_daily_deltas,
    "common-name-lists": snapshots.common_name_lists,
    "common-name-pieces": snapshots.common_name_pieces,
    "ingest-person-documents": person_json.ingest_documents,
    "ingest-person-lines": person_json.ingest_lines,
    "read-person-archives": person_archives.read_archives,
    "flatten-addresses": person_json.flatten_addresses,
    "payments-to-parquet": payments.csv_to_parquet,
    "payment-summary": payments.amount_summary,
    "customer-buckets": payments.customer_buckets,
    "customer-amount-pieces": payments.customer_amount_pieces,
    "bucket-partition-sizes": payments.bucket_partition_sizes,
    "customer-payments": payments.payments_of_customer,
    "look-up": sharded_table.look_up,
    "payments-json-report": payments.json_report,
    "ingest-products": ingest_products,
    "salary-rollup": staff.salary_rollup,
    "publish-staff": staff.publish_staff,
    "max-close": stocks.max_close,
    "sector-volumes": stocks.sector_volumes,
    "store-quote-summaries": price_bars.store_quote_summaries,
    "price-bars": price_bars.price_bars,
    "split-signups": signups.split_by_block_list,
    "signup-dates": signups.signup_dates,
    "event-time-fields": events.event_time_fields,
    "time-folder-keys": events.time_folder_keys,
    "delivery-quality": quality.delivery_quality,
    # Text
    "word-count": words.word_count,
    "word-count-without": words.word_count_without,
    "frequent-word-characters": words.frequent_word_characters,
    "line-word-lists": words.line_word_lists,
    "line-tokens": words.line_tokens,
    "keyword-lines": words.keyword_lines,
    "concatenate-files": words.concatenate_files,
    "concatenated-pieces": words.concatenated_pieces,
    # Declarative reports
    "report": reports.run_report,
    # Files, databases and the catalog
    "copy-text": files.copy_text,
    "split-report": files.split_report,
    "compact-text": files.compact_text,
    "convert": files.convert,
    "archive-records": files.archive_records,
    "to-sequence-files": files.to_sequence_files,
    "read-sequence-files": read_sequence_files,
    "read-input-format": read_input_format,
    "deliver-to-folder": deliveries.deliver_to_folder,
    "export-pairs": files.export_pairs,
    "field-names": files.field_names,
    "describe-source": files.describe_source,
    "staff-report": databases.staff_report,
    "import-range": databases.import_range,
    "export-orders": databases.export_orders,
    "pipe-dump": databases.pipe_dump,
    "look-up-employees": databases.look_up_employees,
    "query-source": databases.query_source,
    "append-orders": catalog.append_orders,
    "create-bucketed": catalog.create_bucketed,
    "reconcile-months": catalog.reconcile_months,
    # Streaming
    "stream-window-counts": word_counts.window_counts,
    "stream-closed-window-counts": word_counts.closed_window_counts,
    "stream-counts-over-baseline": word_counts.counts_over_baseline,
    "stream-delivery-counts": word_counts.delivery_counts,
    "stream-running-totals": word_counts.running_totals,
    "stream-hashtags": hashtags.popular_hashtags,
    "stream-error-lines": routing.error_lines,
    "stream-web-traffic": web_traffic.traffic_per_minute,
    "stream-client-visits": visits.client_visits,
    "stream-peak-load": peak_load.peak_load,
    "stream-keyword-statuses": routing.keyword_statuses,
    "stream-relay": routing.relay,
    "stream-archive": routing.archive,
    "stream-traffic": monitoring.interval_traffic,
    "stream-with-ledger": ledger.copy_with_ledger,
    "read-ledger": ledger.read_ledger,
    "publish-directory": departments.publish_directory,
    "stream-departments": departments.add_departments,
    "stream-upsert-employees": staff_stream.upsert_employees,
    "stream-pay-histories": salaries.pay_histories,
    "stream-fan-out": staff_stream.fan_out,
    "publish-sample-staff": staff_stream.publish_sample_staff,
    # User-defined functions
    "reduce-by-key": folds.reduce_by_key,
    "map-partitions": user_rules.map_partitions,
    "map-groups": user_rules.map_groups,
    "deliver": deliveries.deliver,
    "stream-follow-clients": visits.follow_clients,
    "stream-follow-employees": salaries.follow_employees,
}
