"""Display names, task descriptions and advice text for result codes."""

from collections.abc import Mapping

from tillwise.functions.sql import quote

# Overrides for codes where replacing underscores with spaces doesn't give a readable name.
_DISPLAY_NAMES = {
    "aov": "Average order value",
    "cpa": "Cost per conversion",
    "roas": "ROAS",
    "site_roi": "Sitewide ROI",
    "seo": "SEO",
    "seo_impressions": "Search impressions",
    "seo_clicks": "Search clicks",
    "seo_ctr": "Search click rate",
    "aov_effect": "Order value effect",
    "landing_add_to_cart": "Add to cart (all dates)",
    "ad_value_gap": "Ad value less shop revenue",
    "category_a": "Category A",
    "category_b": "Category B",
    "high_spend_low_roas": "High spend, low ROAS",
    "high_spend_low_conversion": "High spend, few conversions",
    "ok": "OK",
    "add_to_cart_rate": "Cart rate",
    "ctr": "Click rate",
    "ctr_pct": "Click rate in %",
    "store_cvr": "Conversion rate",
    "ads_roas": "ROAS",
    "ads_spend": "Ad spend",
    "ad_group_name": "Ad group",
    "dashboard_label": "Page",
}

# Each description is phrased to complete the sentence "The task is to ...".
_TASK_DESCRIPTIONS = {
    "increase": "increase an ad group's budget",
    "reduce": "reduce an ad group's budget",
    "observe": "keep watching an ad group",
    "fix_first_screen": "rework the top of a landing page",
    "improve_collection": "improve a collection page",
    "improve_product": "improve a product page",
    "clarify_home": "make the home page clearer",
    "check_intent": "check that a page suits its visitors",
    "defend_brand": "defend the searches for the store's name",
    "build_content": "write content for a search intent",
    "screen_relevance": "sort out the searches of an intent",
    "add_funnel_dates": "fetch the funnel events with their dates",
    "find_biggest_lever": "find out what would move sales the most",
}

# Recommendation text for each finding, action and alert.
_ADVICE = {
    "traffic_not_converting": "Visits held but revenue fell. Look at conversion and order value.",
    "growth_with_higher_spend": "Revenue held on more ad spend. Check that the extra spend pays.",
    "review_trend": "Read revenue, orders and conversion rate together before acting.",
    "traffic": "If visits grow faster than orders, review the pages on which they land.",
    "ads": "Decide on each ad group separately; see the budget advice.",
    "increase": "It converts and pays back. Raise its budget in small steps and watch real orders.",
    "reduce": "It spends much without converting. Cut or pause it and review its search terms.",
    "observe": "There is too little evidence either way. Give it a few more days.",
    "fix_first_screen": "Visitors leave without a cart. Show the offer, price and button at once.",
    "improve_collection": "Few who browse this range go on to buy. Find out where they stop.",
    "improve_product": "Views of this product seldom end in orders. Ask what holds people back.",
    "clarify_home": "Visits that begin here lead to few orders. Test what the page invites to.",
    "check_intent": "Check that the page matches what its visitors came for, also on phones.",
    "defend_brand": "Make sure that the store owns the first result for its own name.",
    "build_content": "Serve this demand with collection pages and buying guides.",
    "screen_relevance": "Sort out which of these searches matter before writing for them.",
    "add_funnel_dates": "Fetch cart and checkout events with their dates, to compare them by week.",
    "revenue": "The revenue bridge shows which factor moved it.",
    "aov": "Compare the two weeks' orders: did prices, discounts or the mix of products change?",
    "ad_spend": "Check that orders moved with the spend.",
    "seo_ctr": "Compare the titles and descriptions of the pages that gained and lost.",
    "high_spend_low_conversion": "Cut the ad groups that spend much without converting.",
    "high_click_low_add_to_cart": "Rework the busy landing pages that get few carts.",
    "high_impression_low_ctr": "Rewrite the search results that are often seen but rarely clicked.",
    "rank_4_20": "Strengthen the pages that rank just below the first results.",
    "seo_keyword_for_ads": "Test ads on the organic keywords that have none yet.",
    "ads_keyword_for_seo": "Write content for the paid terms that have proven themselves.",
    "collect_data": "Nothing stands out yet. Make sure that all four sources deliver data.",
}


def get_display_name(code: str) -> str:
    """Return the display name for a literal code (Python counterpart of ``display_name_expr``)."""
    return _DISPLAY_NAMES.get(code, code.replace("_", " ").capitalize())


def display_name_expr(code_expr: str) -> str:
    """Build a SQL expression that maps a code to its display name."""
    fallback_expr = (
        f"upper(left({code_expr}, 1)) || replace(substr({code_expr}, 2), '_', ' ')"
    )
    return f"coalesce({_lookup_expr(_DISPLAY_NAMES, code_expr)}, {fallback_expr})"


def task_description_expr(code_expr: str) -> str:
    """Build a SQL expression that maps a task code to its description, a lowercase verb phrase."""
    return _lookup_expr(_TASK_DESCRIPTIONS, code_expr)


def advice_expr(code_expr: str) -> str:
    """Build a SQL expression that maps a code to its advice text, or null if there is none."""
    return _lookup_expr(_ADVICE, code_expr)


def _lookup_expr(text_by_code: Mapping[str, str], code_expr: str) -> str:
    entries = ", ".join(
        f"{quote(key)}, {quote(text)}" for key, text in text_by_code.items()
    )
    return f"try_element_at(map({entries}), {code_expr})"
