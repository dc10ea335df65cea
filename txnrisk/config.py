"""Rule thresholds, weights and job defaults.

The values mirror the production rule set: a transaction is suspicious when
enough of four signals fire (large amount, card velocity inside a
micro-batch, a high merchant risk score, a blacklisted merchant).
"""

from __future__ import annotations

from dataclasses import dataclass

# Date the age bands are measured against in reproducible reports.
REPORT_AS_OF = "2025-02-01"

# Six-hour slots group the history export into batches for velocity.
HISTORY_BATCH_SECONDS = 6 * 3600

# One-hour slots of broker arrival time group topic records into batches.
TOPIC_BATCH_SECONDS = 3600


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds and weights of the four fraud rules.

    amount_threshold:   high-amount signal fires when ``amt > amount_threshold``.
    velocity_threshold: high-velocity signal fires when a card has at least this
                        many transactions in its batch (every one of them is marked).
    merchant_risk_threshold: merchant-risk signal fires when ``risk_score >= this``.
    weights:            points for (amount, velocity, merchant risk, blacklist).
    fraud_cutoff:       ``fraud_flag`` is ``risk_score_computed >= fraud_cutoff``.
    """

    amount_threshold: float = 200.0
    velocity_threshold: int = 3
    merchant_risk_threshold: int = 70
    amount_weight: int = 25
    velocity_weight: int = 30
    merchant_risk_weight: int = 25
    blacklist_weight: int = 20
    fraud_cutoff: int = 50


DEFAULT_RULES = RuleConfig()

# Masked text replaces every non-empty line of a personal field.
MASK_TOKEN = "***MASKED***"

# Age bands: (exclusive upper bound in whole years, label); older ages fall in the last label.
AGE_BANDS = ((26, "18-25"), (36, "26-35"), (51, "36-50"), (66, "51-65"))
AGE_BAND_OLDEST = "65+"

# Merchant risk report bands: (exclusive upper bound, label); higher scores are the last label.
RISK_BUCKETS = ((25, "Low (0-24)"), (50, "Medium (25-49)"), (75, "High (50-74)"))
RISK_BUCKET_TOP = "Very High (75-100)"

# Hours 6..21 are day time in the reports and the time dimension.
DAY_START_HOUR = 6
DAY_END_HOUR = 21
