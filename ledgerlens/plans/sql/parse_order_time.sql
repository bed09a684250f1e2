SELECT update_id, created_at, created_at_utc
FROM order_updates JOIN checked_updates USING (update_id)
