"""Row-by-row reference implementations for expected results that can't be expressed in SQL."""

import json
from decimal import Decimal

from shopwarden.functions.text import WHITE_SPACE

NOT_JSON = object()


def strip(text: str) -> str:
    return text.strip(WHITE_SPACE)


def parse_epoch_millis(value: Decimal | int | None) -> int | None:
    if value is None:
        return None
    millis = int(value) * 1000 if int(value) < 10**10 else int(value)
    return millis if 0 <= millis < 253_402_300_800_000 else None


def is_real_user(user_id: str | None) -> bool:
    return user_id not in (None, "", "default_user")


def parse(payload: str | None):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return NOT_JSON


def repair_text(text: str | None) -> tuple[str | None, str]:
    for codec in ("utf8", "gbk") if text else ():
        try:
            decoded = text.encode("latin-1").decode(codec)
        except UnicodeError:
            continue
        return decoded, "unchanged" if decoded == text else codec
    return text, "unchanged"


def split_title(title: str | None) -> tuple[str, str, str, str | None]:
    def split_at_first_chinese_char(text: str) -> tuple[str, str]:
        index = next(
            (i for i, c in enumerate(text) if 0x4E00 <= ord(c) <= 0x9FA5), len(text)
        )
        return text[:index], text[index:]

    if not strip(title or ""):
        return "", "", "", title
    full_title = repair_text(title)[0]
    brand, _, rest = full_title.partition("丨")
    latin, chinese = split_at_first_chinese_char(rest)
    if not (brand and chinese and "\n" not in chinese[:-1]):
        brand, (latin, chinese) = "", split_at_first_chinese_char(full_title)
    return (
        strip(brand),
        strip(latin) if chinese else full_title,
        strip(chinese),
        full_title,
    )
