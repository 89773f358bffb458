"""Business rules used to generate sample data and validate staged rows."""

from decimal import Decimal

# Source system codes. Order statuses are listed in lifecycle order.
PROCESSING, SHIPPED, DELIVERED = ORDER_STATUSES = ("Processando", "Enviado", "Entregue")
CHANNELS = ("Website", "Marketplace")
SEGMENTS = ("Bronze", "Prata", "Ouro", "Platinum")
GENDERS = ("M", "F")

# Maximum number of days from the order date to shipment and to delivery.
SHIPPED_BY_DAY = 7
DELIVERED_BY_DAY = 30

# Inclusive (min, max) ranges.
STOCK_UNITS_RANGE = (10, 500)
SHIPPING_COST_RANGE = (0, 50)
ITEMS_PER_ORDER_RANGE = (1, 5)
UNITS_PER_ITEM_RANGE = (1, 3)
ORDER_AGE_DAYS_RANGE = (1, 730)
CUSTOMER_AGE_YEARS_RANGE = (18, 70)
DISCOUNT_RANGE = (0.05, 0.25)

# List price ranges by category id, with a default for all other categories.
PRICE_BANDS = {(1, 2): (800, 5000), (3, 5): (300, 2000), (6, 7): (150, 1500)}
DEFAULT_PRICE_BAND = (20, 200)

COST_RATIO = Decimal("0.6")
DISCOUNT_PROBABILITY = 0.2

# Maximum error from rounding an amount to cents.
HALF_CENT = Decimal("0.005")
