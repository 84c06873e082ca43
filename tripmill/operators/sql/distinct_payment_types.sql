SELECT DISTINCT payment_type FROM {{valid:trips}}
