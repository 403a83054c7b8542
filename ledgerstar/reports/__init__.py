"""Business reports. Amounts stay in the account's currency and are never converted."""
