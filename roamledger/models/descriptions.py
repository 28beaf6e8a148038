"""Descriptions of the published columns, stored as metadata with every table and view."""

_ORDER_DESCRIPTIONS = {
    "currency": "Upper-case code of the currency that was paid in.",
    "card_country": "Code of the card's country, which the payment processor may leave out.",
    "destination_country": "Code of the country in which the package works.",
    "payment_method": "The way of paying, in snake case.",
    "status": "Lower-case status; completed, refunded or failed are expected.",
    "esim_package": "The package's label in the shop.",
    "package_data_gigabytes": "Gigabytes named in the label; null if it names none.",
    "package_validity_days": "Days of validity named in the label; null if it names none.",
    "is_unlimited_package": "The label is exactly 'Unlimited'.",
    "is_completed": "The status is completed; null without a status.",
    "is_refunded": "The status is refunded; null without a status.",
    "is_failed": "The status is failed; null without a status.",
    "created_at": "UTC time at which the record came into being.",
    "updated_at": "UTC time at which this status was set.",
}
_SIGNUP_DESCRIPTIONS = {
    "platform": "Lower-case platform used to sign up.",
    "acquisition_channel": "The channel credited with the signup, in snake case.",
    "ip_country": "Code of the country that the signup came from, if it could be located.",
    "ip_country_name": "Name of the signup country; null if its code is not listed.",
}

COLUMN_DESCRIPTIONS = {
    **_ORDER_DESCRIPTIONS,
    **{
        f"order_{name}": description
        for name, description in _ORDER_DESCRIPTIONS.items()
    },
    **_SIGNUP_DESCRIPTIONS,
    **{
        f"user_signup_{name}": description
        for name, description in _SIGNUP_DESCRIPTIONS.items()
    },
    "order_status_key": "Hash of order_id and updated_at, shared by copies of a status change.",
    "order_id": "The order.",
    "user_id": "The user; null where the shop recorded none.",
    "signup_at": "UTC time of the signup; null if the source's text is unreadable.",
    "user_signup_at": "UTC time of the buyer's signup.",
    "country_code": "Two-letter country code.",
    "country_name": "The country's name for display.",
    "order_card_country_name": "Name of the card's country; null if its code is not listed.",
    "order_destination_country_name": "Name of the destination; null if its code is not listed.",
    "amount": "Price in the order's currency.",
    "order_amount_local": "Price in the order's currency.",
    "usd_rate": "Units of the currency that one US dollar buys.",
    "order_amount_usd": "Price in US dollars at the rate of processing; null without a rate.",
    "valid_from": "First instant at which this version holds.",
    "valid_to": "First instant at which this version no longer holds; null while it is open.",
    "customer_attempt_number": "Position among all the customer's orders, from 1.",
    "is_first_attempt": "No order of the customer comes before this one.",
    "customer_purchase_number": "Position among the customer's purchases; null on other orders.",
    "is_first_purchase": "This purchase won the customer; null on other orders.",
    "previous_purchase_at": "Time of the purchase before this one.",
    "days_since_previous_purchase": "Calendar days since the purchase before this one.",
    "customer_first_purchase_at": "Time of the customer's earliest dated purchase.",
    "days_since_first_purchase": "Calendar days since the customer's earliest dated purchase.",
    "customer_prior_completions": "The customer's earlier orders that now stand completed.",
    "customer_prior_refunds": "The customer's earlier orders that now stand refunded.",
    "customer_prior_failures": "The customer's earlier orders that now stand failed.",
    "total_orders": "The customer's orders in any status.",
    "completed_orders": "The customer's orders that stand completed.",
    "refunded_orders": "The customer's orders that stand refunded.",
    "failed_orders": "The customer's orders that stand failed.",
    "total_purchases": "The customer's orders with a status other than failed.",
    "total_revenue_usd": "US dollars from the customer's completed orders.",
    "total_refunded_usd": "US dollars paid back for the customer's refunded orders.",
    "first_order_at": "Time of the customer's earliest order.",
    "last_order_at": "Time of the customer's latest order.",
    "first_purchase_at": "Time of the customer's earliest purchase.",
    "last_purchase_at": "Time of the customer's latest purchase.",
    "last_order_updated_at": "Time of the latest status change in any of the customer's orders.",
    "days_to_second_purchase": "Calendar days from the first purchase to the second.",
    "customer_lifetime_days": "Calendar days from the first order to the last; 0 for one order.",
    "is_repeat_purchaser": "The customer has made at least two purchases.",
    "acquisition_cohort_month": "First instant of the month of the first purchase.",
    "has_repeat_within_90d": "The second purchase came at most 90 days after the first.",
    "has_repeat_within_365d": "The second purchase came at most 365 days after the first.",
}
