-- Insert and update notifications, one per change id.
SELECT DISTINCT change_id, order_id, upper(operation) AS operation, updated_at FROM order_changes
WHERE upper(operation) IN ('INSERT', 'UPDATE')
