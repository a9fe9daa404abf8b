"""Registry of all queries by name, used by the CLI."""

from trastienda.plans.loading.create import create_warehouse
from trastienda.plans.loading.customers import load_customers
from trastienda.plans.loading.deliveries import partial_deliveries
from trastienda.plans.loading.geography import load_geography
from trastienda.plans.loading.monthly import resume_sales_load
from trastienda.plans.loading.order_book import (
    place_purchase_orders,
    update_order_statuses,
)
from trastienda.plans.loading.products import load_products
from trastienda.plans.loading.refresh import refresh_warehouse
from trastienda.plans.loading.summary import price_list_changes, upsert_summary
from trastienda.plans.loading.variants import load_variants
from trastienda.plans.models.anomalies import flag_unusual_tickets
from trastienda.plans.models.baskets import frequent_product_sets
from trastienda.plans.models.demand import forecast_category_demand, price_elasticity
from trastienda.plans.models.recommendations import recommend_products
from trastienda.plans.models.repurchase import predict_repurchase
from trastienda.plans.models.segments import segment_customers
from trastienda.plans.quality.checks import (
    audit_warehouse,
    check_column_limits,
    check_foreign_keys,
    check_required_values,
    check_unique_keys,
    check_value_rules,
)
from trastienda.plans.quality.identities import (
    customer_identity_groups,
    match_duplicate_customers,
)
from trastienda.plans.quality.reconcile import (
    reconcile_ledger_sales,
    reconcile_sale_totals,
    unsupported_returns,
)
from trastienda.plans.quality.skus import suggest_sku_fixes
from trastienda.plans.reports.customers import (
    cohort_retention,
    customer_rfm,
    sales_by_customer_profile,
)
from trastienda.plans.reports.estimates import (
    approx_distinct_buyers,
    approx_frequent_skus,
    approx_ticket_quantiles,
)
from trastienda.plans.reports.marketing import campaign_results, promotion_results
from trastienda.plans.reports.mart import publish_sales_mart
from trastienda.plans.reports.sales import (
    daily_sales_trend,
    product_abc_classes,
    sales_margin_cube,
    top_products_per_branch,
)
from trastienda.plans.retail.catalogue import (
    build_sku_codes,
    enrich_line_prices,
    fill_missing_texts,
    sample_variants_per_product,
)
from trastienda.plans.retail.lead_times import supplier_lead_times
from trastienda.plans.retail.overdue import overdue_orders
from trastienda.plans.retail.promotions import (
    active_promotions,
    apply_promotions,
    split_customers_weighted,
)
from trastienda.plans.retail.purchasing import (
    agreed_cost_audit,
    cost_as_of_sale,
    supplier_spend,
)
from trastienda.plans.retail.scorecard import supplier_scorecard
from trastienda.plans.retail.staff import assign_sellers, eligible_staff, staff_roster
from trastienda.plans.staging.customers import transform_customers
from trastienda.plans.staging.losses import (
    rejected_lines,
    stage_counts,
    ticket_header_conflicts,
    unmatched_lookup_values,
)
from trastienda.plans.staging.products import transform_products
from trastienda.plans.staging.purchases import (
    purchase_status_counts,
    transform_purchases,
)
from trastienda.plans.staging.sales import transform_sales
from trastienda.plans.staging.variants import transform_variants
from trastienda.plans.stock.balances import (
    month_end_stock,
    stock_running_balance,
    stockout_periods,
)
from trastienda.plans.stock.losses import shrinkage_and_returns
from trastienda.plans.stock.replenishment import (
    idle_stock,
    low_stock,
    reorder_proposals,
    size_curves,
)
from trastienda.plans.stock.transfers import reconcile_transfers, transfer_proposals
from trastienda.plans.stock.valuation import fifo_cost_of_goods, moving_average_cost
from trastienda.plans.upkeep.history import customer_change_history
from trastienda.plans.upkeep.sales import (
    assign_surrogate_keys,
    delete_reloaded_sales,
    shift_sale_times,
)
from trastienda.streaming.customers import stream_customer_upsert
from trastienda.streaming.ledger import stream_low_stock_alerts, stream_sale_postings
from trastienda.streaming.purchases import stream_drop_resent_lines
from trastienda.streaming.sales import stream_hourly_revenue, stream_sales_ingest

QUERIES = {
    query.__name__: query
    for query in (
        active_promotions,
        agreed_cost_audit,
        apply_promotions,
        approx_distinct_buyers,
        approx_frequent_skus,
        approx_ticket_quantiles,
        assign_sellers,
        assign_surrogate_keys,
        audit_warehouse,
        build_sku_codes,
        campaign_results,
        check_column_limits,
        check_foreign_keys,
        check_required_values,
        check_unique_keys,
        check_value_rules,
        cohort_retention,
        cost_as_of_sale,
        create_warehouse,
        customer_change_history,
        customer_identity_groups,
        customer_rfm,
        daily_sales_trend,
        delete_reloaded_sales,
        eligible_staff,
        enrich_line_prices,
        fifo_cost_of_goods,
        fill_missing_texts,
        flag_unusual_tickets,
        forecast_category_demand,
        frequent_product_sets,
        idle_stock,
        load_customers,
        load_geography,
        load_products,
        load_variants,
        low_stock,
        match_duplicate_customers,
        month_end_stock,
        moving_average_cost,
        overdue_orders,
        partial_deliveries,
        place_purchase_orders,
        predict_repurchase,
        price_elasticity,
        price_list_changes,
        product_abc_classes,
        promotion_results,
        publish_sales_mart,
        purchase_status_counts,
        recommend_products,
        reconcile_ledger_sales,
        reconcile_sale_totals,
        reconcile_transfers,
        refresh_warehouse,
        rejected_lines,
        reorder_proposals,
        resume_sales_load,
        sales_by_customer_profile,
        sales_margin_cube,
        sample_variants_per_product,
        segment_customers,
        shift_sale_times,
        shrinkage_and_returns,
        size_curves,
        split_customers_weighted,
        staff_roster,
        stage_counts,
        stock_running_balance,
        stockout_periods,
        stream_customer_upsert,
        stream_drop_resent_lines,
        stream_hourly_revenue,
        stream_low_stock_alerts,
        stream_sale_postings,
        stream_sales_ingest,
        suggest_sku_fixes,
        supplier_lead_times,
        supplier_scorecard,
        supplier_spend,
        ticket_header_conflicts,
        top_products_per_branch,
        transfer_proposals,
        transform_customers,
        transform_products,
        transform_purchases,
        transform_sales,
        transform_variants,
        unmatched_lookup_values,
        unsupported_returns,
        update_order_statuses,
        upsert_summary,
    )
}
