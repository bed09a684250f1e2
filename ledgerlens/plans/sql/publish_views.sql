SELECT *, row_number() OVER (ORDER BY phantom_revenue_leak DESC, source, medium, campaign) AS leak_rank
FROM channel_totals
