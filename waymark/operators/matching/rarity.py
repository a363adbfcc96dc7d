"""Find tokens rare enough to identify an address almost uniquely."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import number_label, words
from waymark.operators.dictionary.entries import label_dictionary, number_labels
from waymark.operators.matching.settings import MatchSettings, Register
from waymark.operators.ranking import top_n_per_group


def find_rarest_tokens(
    rows: DataFrame, register: Register, settings: MatchSettings
) -> DataFrame:
    """Return the rarest name word or unique house number found in the register, per row and element."""
    register.prepare(streets=True, complements=True)
    rare_names = (
        register.street_roles.union(register.complement_roles)
        .filter(
            f"default_role = 'N' AND as_name + as_last <= {settings.rare_word_uses}"
        )
        .selectExpr("element", "word AS token", "as_name + as_last AS occurs")
    )
    unique_numbers = label_dictionary(number_labels(register.addresses)).filter(
        "occurs = 1"
    )
    number_tokens = F.array(number_label("housenumber", "number_ext"))
    tokens_by_element = F.map_from_arrays(
        F.lit(["STREET", "COMPLEMENT", "HOUSENUMBER"]),
        F.array(words("street"), words("complement"), number_tokens),
    )
    tokens = rows.select(
        "row_id", F.explode(tokens_by_element).alias("element", "tokens")
    )
    tokens = tokens.selectExpr(
        "row_id", "element", "explode(array_distinct(tokens)) AS token"
    )
    matched = tokens.join(rare_names.union(unique_numbers), ["element", "token"])
    rarest = top_n_per_group(matched, ["row_id", "element"], ["occurs", "token"])
    return rarest.select("row_id", "element", "token", "occurs")
