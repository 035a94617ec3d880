-- Delivered order documents whose embedded customer is in SP.
SELECT _id, purchase_date FROM ({build_orders_summary}) d WHERE status = 'delivered' AND customer.state = 'SP'
