-- The order document collection as written and read back.
{build_orders_summary}
